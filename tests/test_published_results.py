"""Publishing, files to observations and the supply table, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from statcube.sources.schemas import TABLES
from statcube.sources.sinks import read_csv_records, read_csv_text, write_csv


def write(spark, folder, **rows):
    """Every landed table in ``folder``: the given rows (dicts; missing fields are null), or none."""
    for name, schema in TABLES.items():
        values = [tuple(row.get(f.name) for f in schema) for row in rows.get(name, [])]
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_csv_records_keep_line_breaks(spark, tmp_path):
    rows = [(1.5, "a\nb"), (None, ""), (2e-7, None), (1e20, 'x,"y" ')]
    write_csv(spark.createDataFrame(rows, "v double, label string"), str(tmp_path / "csv"))
    got = {r.row_text for r in read_csv_records(spark, str(tmp_path / "csv")).collect()}
    assert got == {'1.5,"a\nb"', ',""', "0.0000002,", '100000000000000000000.0,"x,""y"" "'}


def test_numbers_of_a_wide_table_are_compiled(spark, tmp_path):
    from statcube.sources.sinks import as_csv_text
    wide = spark.range(3).select(*[(F.col("id") / (i + 3)).alias(f"c{i}") for i in range(20)])
    code = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package$").__getattr__("MODULE$")
    sizes = code.codegenStringSeq(as_csv_text(wide)._jdf.queryExecution().executedPlan())
    assert all(sizes.apply(i)._3().maxMethodCodeSize() < 65_536 for i in range(sizes.size()))
    assert as_csv_text(wide).first()[0] == "0.0"


# A message made up for the test. Its header and the landing log disagree about the release time.
MESSAGE = """<message:GenericData xmlns:message="urn:m" xmlns:generic="urn:g"><message:Header><message:Prepared>2024-03-01T01:30:00Z</message:Prepared>
</message:Header><message:DataSet>%s</message:DataSet></message:GenericData>"""
OBS = """<generic:Obs><generic:ObsKey><generic:Value id="REGION" value=" a&#10;B"/><generic:Value id="TIME_PERIOD" value="2024-01"/></generic:ObsKey>
<generic:ObsValue value="%s"/><generic:Attributes><generic:Value id="OBS_STATUS" value="null"/></generic:Attributes></generic:Obs>"""
