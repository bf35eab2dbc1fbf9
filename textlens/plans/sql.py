"""The exact jobs stated a second time, as DuckDB SQL over the input tables. Tests compare the two.

Each `<name>.sql` beside a job defines the relation of that name, and lists the relations that it builds on in a line
`-- uses: ...`. `$name(x)` stands for the content of `<name>.sql` with `x` in place of `$input`.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent.parent


def _read_sql_file(name: str) -> str:
    return next(PACKAGE_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")


def _expand_macros(text: str) -> str:
    return re.sub(
        r"\$(\w+)\((\w+)\)",
        lambda call: f"({_expand_macros(_read_sql_file(call[1]).replace('$input', call[2]))})",
        text,
    )


def _collect_relations(text: str, found: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"\w+", " ".join(re.findall(r"-- uses: (.*)", text))):
        if name not in found:
            definition = _expand_macros(_read_sql_file(name))
            _collect_relations(definition, found)[name] = definition
    return found


def complete(select: str) -> str:
    """One statement of `select` and everything that it uses."""
    select = _expand_macros(select)
    definitions = [
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in _collect_relations(select, {}).items()
    ]
    return (
        f"WITH {', '.join(definitions)}\nSELECT * FROM (\n{select}\n)"
        if definitions
        else select
    )


def load_statement(name: str) -> str:
    return complete(_read_sql_file(name))
