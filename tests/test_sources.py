"""CSV round trips with awkward text, and both ways of the new-key anti join."""

import os

from lokerflow.operators.cleaning import only_new
from lokerflow.schemas import RAW_COLUMNS
from lokerflow.sources.csv_files import read_geo, read_raw_batch, write_csv


def test_raw_batch_csv_keeps_quotes_commas_newlines_and_spaces(spark, tmp_path):
    # made-up rows for the test, with the characters a CSV must quote
    rows = [
        ('Engineer, "Senior"', "Posted 1 hari", "  Bandung , Jawa Barat ", "Full time", "IT (Software)",
         "PT \"Alfa\"", "Rp 1 – Rp 2", "2025-07-10 10:00:00", "Line one\nline two; ok"),
        ("NA", "", None, "n/a", "na", " NA", "null", "2025-07-10 10:00:00", "N/A"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    path = str(tmp_path / "batch")
    write_csv(df, path)
    back = read_raw_batch(spark, path).collect()
    first = next(r for r in back if r.job_titles is not None)
    second = next(r for r in back if r.job_titles is None)
    assert tuple(first) == rows[0]
    # tokens become NULL, lookalikes ('na', ' NA') stay
    assert tuple(second) == (None, None, None, None, "na", " NA", None, "2025-07-10 10:00:00", None)


def test_geo_file_reads_null_word_as_null(spark, tmp_path):
    path = tmp_path / "geo.csv"
    path.write_text("name,lat,long\nDKI JAKARTA,-6.2,106.8\n KALIMANTAN UTARA ,null,null\n")
    rows = read_geo(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("DKI JAKARTA", -6.2, 106.8), (" KALIMANTAN UTARA ", None, None)]


def test_new_key_test_same_result_with_and_without_broadcast(spark, sf_mid):
    staged = spark.read.parquet(os.path.join(sf_mid, "staged_postings.parquet"))
    history = spark.read.parquet(os.path.join(sf_mid, "posting_history.parquet"))
    batch = staged.select("job_titles", "company").distinct()
    for null_safe in (False, True):
        small = only_new(batch, history, null_safe=null_safe, batch_rows=10, max_broadcast_rows=1_000_000)
        large = only_new(batch, history, null_safe=null_safe, batch_rows=None)
        a = sorted(map(tuple, small.collect()), key=str)
        b = sorted(map(tuple, large.collect()), key=str)
        assert a == b and len(a) > 0


def test_a_cluster_session_must_name_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from lokerflow.config import shared_dir

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
