"""Code that runs on executors must not need the package installed on the workers.

Runs the workbook scan in a separate Python process whose working directory is
outside the repository; only that process (the Spark driver) has the package
on its path.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_workbook_scan_runs_without_package_on_workers():
    from tests.test_workbook import _book

    work = tempfile.mkdtemp(prefix="outside-", dir="/tmp")
    books = os.path.join(work, "books")
    os.makedirs(books)
    with open(os.path.join(books, "one.xlsx"), "wb") as f:
        f.write(_book())
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from quarry.sources.workbook import workbook_cells
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", {os.path.join(work, 'wh')!r}).getOrCreate())
        print("CELLS", workbook_cells(spark, {books!r}).count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=work, env=env, capture_output=True,
                         text=True, timeout=600)
    assert "CELLS 8" in out.stdout, out.stderr[-3000:]
