"""Plain-SQL statements of what several jobs compute, for cross-checking them on another engine.

Each statement sits in a ``.sql`` file beside the module of the job it
describes, named after the job, and reads the tables by name
(service_requests, request_pages, ingest_audit, load_checkpoints). They are
written for DuckDB. A first line ``-- uses: a, b`` makes the statements of
jobs ``a`` and ``b`` available as common table expressions, so a mart's
statement can build on the enriched layer's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _sources(extra_dirs: tuple[str, ...] = ()) -> dict[str, str]:
    out = {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
    for d in extra_dirs:
        out.update({p.stem: p.read_text() for p in sorted(Path(d).rglob("*.sql"))})
    return out


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip()


def _order(name: str, src: dict[str, str], seen: list[str]) -> None:
    for dep in _uses(src[name]):
        _order(dep, src, seen)
        if dep not in seen:
            seen.append(dep)


def expand(name: str, src: dict[str, str] | None = None) -> str:
    """The statement of ``name`` with every statement it uses inlined as a CTE."""
    src = src or _sources()
    deps: list[str] = []
    _order(name, src, deps)
    if not deps:
        return _body(src[name])
    ctes = ",\n".join(f"{d} AS (\n{_body(src[d])}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(src[name])}\n)"


def statements(extra_dirs: tuple[str, ...] = ()) -> dict[str, str]:
    """Job name -> self-contained SQL text, for every ``.sql`` file in the package.

    ``extra_dirs`` adds statements kept elsewhere; they may use the package's.
    """
    src = _sources(extra_dirs)
    return {name: expand(name, src) for name in src}
