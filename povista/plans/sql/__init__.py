"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each file is named for the job whose result it computes and runs over the
landed tables registered as views under their table names. Tests compare
the Spark jobs with these statements.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def expected_result_queries() -> dict[str, str]:
    return {f[:-4]: open(os.path.join(HERE, f)).read()
            for f in sorted(os.listdir(HERE)) if f.endswith(".sql")}
