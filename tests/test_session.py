"""Where jobs keep their outputs, and the session time zone they rely on."""

from __future__ import annotations

from pitchlens.session import ensure_utc, run_dir, shared_dir


def test_outputs_go_under_the_shared_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == root.rstrip("/")
    a, b = run_dir(spark, "load"), run_dir(spark, "load")
    assert a.startswith(f"{root.rstrip('/')}/load/run-") and a != b


def test_jobs_run_in_utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    spark.conf.set("spark.sql.session.timeZone", old)
