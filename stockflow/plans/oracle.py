"""Independent DuckDB SQL stating what several jobs return.

Each ``sql/<job>.sql`` file is a standalone query over views named like the
input tables; tests run it in DuckDB and compare with the Spark job. Jobs
whose output is approximate, model-based or a sequential replay have no file;
they are checked against brute-force or round-trip tests instead.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job with an oracle file."""
    folder = resources.files("stockflow.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in sorted(folder.iterdir(), key=lambda f: f.name)
            if f.name.endswith(".sql")}
