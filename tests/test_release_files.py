"""Refreshing the layers from CSV release files. All catalog entries here are made up for the tests."""

import gzip

import pytest

from vulnlake.plans import layers
from vulnlake.sources.catalog import CATALOG_FIELDS
from vulnlake.sources.release_files import read_release_files

HEADER = ",".join(CATALOG_FIELDS)
FIRST = HEADER + '''
CVE-2024-0001,Acme ,"Gate, Proxy","Acme ""Gate"" Flaw",2024-01-02,"two
lines, ""quoted""",Patch.,2024-01-23,Known,N/A,"CWE-20, CWE-79"
CVE-2024-0002,Østerdal Data,Hub,Hub Flaw,2024-01-03,,Patch.,TBD,Unknown, N/A,NULL
CVE-2024-0002,Østerdal Data,Hub,Hub Flaw,2024-01-03,,Patch.,TBD,Unknown, N/A,NULL
'''
# Another order of columns, other case, one more column and a byte order mark.
SECOND = "\ufeffextra,CWES," + ",".join(CATALOG_FIELDS[:-1]) + """
x,CWE-1,CVE-2024-0003,Keldra,Mail,Mail Flaw,2024-02-01,text,Patch.,2024-02-22,Unknown,,
"""


def deliver(folder, **files):
    for release, text in files.items():
        path = folder / f"release_id={release[1:]}"
        path.mkdir(parents=True)
        (path / "catalog.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_compressed_files_are_read_without_moving_their_records(spark, tmp_path):
    folder = deliver(tmp_path / "in", r202401091=FIRST)
    (tmp_path / "in" / "release_id=202402061").mkdir()
    (tmp_path / "in" / "release_id=202402061" / "catalog.csv.gz").write_bytes(gzip.compress(SECOND.encode("utf-8")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        lines = read_release_files(spark, folder, str(tmp_path / "staging"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert [(r["line_no"], r["cveID"][-1]) for r in lines.orderBy("line_no").collect()] == [(1, "1"), (2, "2"), (3, "2"), (4, "3")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
