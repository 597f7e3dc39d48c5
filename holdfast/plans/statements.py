"""The jobs' results restated in DuckDB's SQL, as a second, independent definition to test them against.

Each `sql/<name>.sql` holds one SELECT over the input tables. It may also read another file's result, as if
that file's name were a view.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]


def load_sql_statements(*folders: Path) -> dict[str, str]:
    """Every statement under the folders, or in this package, by name, each complete with those that it reads."""
    files = [
        path
        for folder in folders or [PACKAGE_DIR]
        for path in sorted(folder.rglob("*.sql"))
    ]
    texts = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def needed(name: str) -> list[str]:
        sources = [
            source
            for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", texts[name])
            if source in texts
        ]
        return list(
            dict.fromkeys(
                [*(earlier for source in sources for earlier in needed(source)), name]
            )
        )

    def complete(name: str) -> str:
        views = ",\n".join(f"{view} AS (\n{texts[view]})" for view in needed(name))
        return f"WITH {views}\nSELECT * FROM {name}"

    return {name: complete(name) for name in texts}
