"""vitrine: integrity-checked loading and analytics for a museum's collection and visits, on Spark.

Raw feeds are judged against a declared spec (types, keys, widths, domains,
references and business rules); accepted rows form typed tables and rejected
rows keep their reasons. On the accepted tables the library answers
relational questions (division, largest groups with ties, multi-valued keys),
reports daily attendance and revenue, cascades deletions, and keeps the same
figures live from a visit stream.
"""

__all__ = ["spec"]
