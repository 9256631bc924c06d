"""Catalog of the table-level queries, and a command line to run one.

``python -m linework.plans.catalog NAME TABLES_DIR [OUTPUT]`` runs query NAME over the
Parquet tables in TABLES_DIR and prints its first rows, or writes it to OUTPUT as Parquet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linework.plans import graph_queries as gq
from linework.plans import matrix_queries as mq
from linework.plans import text_queries as tq

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (tq, gq, mq)


def batch_queries() -> dict[str, Query]:
    """Every query function of the three query modules, by name."""
    out: dict[str, Query] = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "")
                    == module.__name__):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    from linework.session import build_session

    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3) or args[0] not in batch_queries():
        print(__doc__, file=sys.stderr)
        print("queries: " + ", ".join(sorted(batch_queries())), file=sys.stderr)
        return 1
    spark = build_session()
    df = batch_queries()[args[0]](spark, args[1])
    if len(args) == 3:
        df.write.mode("errorifexists").parquet(args[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
