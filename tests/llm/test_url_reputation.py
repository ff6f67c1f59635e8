"""Rules, parts of URLs, and how labels reach hosts without any."""

from vitrine.llm.url_reputation import judged_urls


def test_parts_and_rules(spark):
    cases = {
        "https://Blog.Example.ORG/es/1?x=/": ("blog.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/a://b": ("a.com", "/fr/a://b", "com/fr/", "allow"),
        "http://a.com?de/": ("a.com", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://é.com/de/\nx": ("é.com", "/de/\nx", "com/de/", "block"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(df).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judged_urls(df.limit(0)).count() == 0


def test_labels_of_a_host_and_its_domain_decide(spark):
    urls = [f"http://bad{i}.spam.com/de/{j}" for i in range(8) for j in range(20)]
    urls += [f"http://good{i}.news{i}.com/fr/{j}" for i in range(20) for j in range(20)]
    urls += ["http://bad1.spam.com/en/", "http://new.spam.com/en/", "http://good1.news1.com/en/", "http://new.new.com/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judged_urls(df).where("rule is null").collect()}
    assert list(dict(sorted(got.items())).values()) == ["block", "block", "allow", "allow"]
