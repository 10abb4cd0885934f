from aerolytics.session import checkpoint_dir, local_path, scratch_path
from aerolytics.sources.tables import path_exists, table_glob


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and "/aerolytics-scratch/x-" in a
    assert not path_exists(spark, a)


def test_local_path_and_table_glob(spark, small_dir):
    assert local_path("file:/tmp/a/b") == "/tmp/a/b"
    assert local_path("file:///tmp/a") == "/tmp/a"
    glob = table_glob(small_dir, "flights")
    assert glob.endswith("flights.parque[t]")
    assert spark.read.parquet(glob).count() == spark.read.parquet(f"{small_dir}/flights.parquet").count()
