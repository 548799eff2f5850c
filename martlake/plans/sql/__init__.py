"""DuckDB SQL stating what each query returns, over views named like the raw tables.

``{clean}`` expands to the shared cleaned-input CTEs, ``{gold}`` to the gold
rows and ``{width}`` to per-row gold widths.  Used by the test-suite as an
independent statement of each query's result.
"""

from __future__ import annotations

from importlib import resources

_PARTS = ("clean", "gold", "width")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _part(name: str) -> str:
    lines = [ln for ln in _text(f"_{name}").splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The DuckDB SQL of query ``name`` with its shared parts expanded."""
    text = _text(name)
    for part in _PARTS:
        token = "{" + part + "}"
        if token in text:
            text = text.replace(token, _part(part))
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
