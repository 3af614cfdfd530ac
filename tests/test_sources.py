"""Raw CSV exports clean to the same tables as Parquet ones; extracts are headed CSV."""

import glob
import os

from shoplens.plans.tables import ShopTables
from shoplens.sources import export_csv, load_raw


def test_csv_exports_clean_like_parquet(spark, sf0001, out_dir):
    csv_dir = os.path.join(out_dir, "csv")
    for name, df in load_raw(spark, sf0001).items():
        df.coalesce(1).write.option("header", True).csv(os.path.join(csv_dir, f"{name}.csv"))
    from_csv = ShopTables(spark, load_raw(spark, csv_dir, fmt="csv"))
    from_parquet = ShopTables.from_dir(spark, sf0001)
    for table in ("customers", "orders", "order_items", "shipping"):
        a, b = from_csv.clean(table), from_parquet.clean(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_writes_one_headed_file(spark, out_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").repartition(3)
    path = os.path.join(out_dir, "extract")
    export_csv(df, path)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == "id,v"
