"""What the queries compute, stated a second time as plain DuckDB SQL, for the tests to compare them with.

Each ``<query>.sql`` reads the input tables as views of the same names. It may also read the shared definitions in
``terms/``, which ``statement`` puts in front of it as common table expressions.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """The queries that have SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query(name: str) -> str:
    """The complete SQL of one query."""
    return prepend_ctes((_SQL_DIR / f"{name}.sql").read_text())


def prepend_ctes(query: str) -> str:
    """``query``, preceded by every term that it needs, directly or through other terms."""
    terms = {path.stem: path for path in (_SQL_DIR / "terms").glob("*.sql")}
    needed: dict[str, str] = {}

    def gather(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in terms and name not in needed:
                definition = terms[name].read_text()
                gather(definition)
                needed[name] = definition

    gather(query)
    if not needed:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in needed.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
