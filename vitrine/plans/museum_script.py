"""The accepted museum tables as a script of SQL insert statements."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.museum_spec import TABLE_ORDER, MUSEUM
from vitrine.spec import Field

#: What the tables are called in the museum's own database.
DATABASE_NAMES = {
    "room": "SALLE", "movement": "COURANT", "artist": "ARTISTE", "visitor": "VISITEUR",
    "artwork": "OEUVRE", "sculpture": "SCULPTURE", "painting": "TABLEAU", "visit": "VISITE",
}


def _literal(field: Field) -> Column:
    """The value as SQL text, whatever the database's date settings are."""
    value, quote = F.col(field.name), F.lit("'")
    if field.kind in ("year", "long"):
        text = value.cast("string")
    elif field.kind == "dmy_date":
        text = F.concat(quote, F.date_format(value, "dd-MM-yyyy"), quote)
    elif field.kind == "timestamp":
        text = F.concat(F.lit("TO_DATE('"), F.date_format(value, "dd-MM-yyyy HH:mm:ss"), F.lit("', 'DD-MM-YYYY HH24:MI:SS')"))
    else:
        text = F.concat(quote, F.replace(value, quote, F.lit("''")), quote)
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, seq and statement for every row of the accepted ``tables``."""
    def of_table(name: str) -> DataFrame:
        spec = MUSEUM[name]
        values = F.concat_ws(", ", *map(_literal, spec.fields))
        statement = F.concat(F.lit(f"INSERT INTO {DATABASE_NAMES[name]} VALUES ("), values, F.lit(");"))
        return tables[name].select(F.lit(name).alias("table_name"), F.col(spec.sequence).alias("seq"), statement.alias("statement"))

    return reduce(DataFrame.unionByName, map(of_table, TABLE_ORDER))


def script_parts(statements: DataFrame) -> dict[str, DataFrame]:
    """The statements of each table, by the name of its folder; parents come before children in the names' order."""
    return {
        f"part={place}-{name}": statements.where(F.col("table_name") == name).select(F.col("statement").alias("value"))
        for place, name in enumerate(TABLE_ORDER, 1)
    }


def write_script(statements: DataFrame, path: str) -> None:
    """Write the statements as text, a folder for each table.

    Tables are written one by one, so statements go straight to their file. One
    write of all folders would sort every task's statements by folder first.
    """
    for folder, rows in script_parts(statements).items():
        rows.write.text(f"{path}/{folder}")
