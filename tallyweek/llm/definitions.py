"""DuckDB reference queries for the corpus jobs expressible in SQL. Tests compare job output against them."""

from importlib.resources import files

SQL_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (files("tallyweek.llm") / "sql").iterdir()
}
