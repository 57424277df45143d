"""Deliveries add up to one full load, can be repeated, resumed and withdrawn."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import deliveries
from starmart.plans.deliveries import apply_delivery, withdraw_delivery
from starmart.plans.star import CLEANERS, PublishedStar, RawStar
from starmart.sources.versions import Superseded, current_version, publish_tables, switch_version


class Part(RawStar):
    """Some of the raw rows; the first two parts share a third of them."""

    def __init__(self, spark, folder, wanted):
        super().__init__(spark, folder)
        self.wanted = wanted

    def raw(self, source):
        rows = super().raw(source)
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
        return rows.where(part.isin(self.wanted)) if source == "date_details" else rows.where(part.isin(self.wanted[:1]))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def same_star(published, parts):
    for name in CLEANERS:
        want = parts[0].table(name)
        for part in parts[1:]:
            want = want.unionByName(part.table(name))
        assert same(published.table(name), want.distinct() if name == "dim_date_times" else want), name
        rejected = published.spark.read.parquet(*(f"{published.root}/{f}" for f in published.version.tables[f"rejected/{name}"]))
        assert rejected.count() == sum(part.cleaned(name).rejected.count() for part in parts)


def test_deliveries_add_up_and_can_be_withdrawn(spark, data_dir, tmp_path, monkeypatch):
    root, folder = str(tmp_path / "wh"), f"{data_dir}/odd"
    first, second = Part(spark, folder, [0, 1]), Part(spark, folder, [1, 2])
    apply_delivery(spark, root, "first", first)
    same_star(PublishedStar(spark, root), [first])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "switch_version", stopped)
        with pytest.raises(KeyboardInterrupt):
            apply_delivery(spark, root, "second", second)
    same_star(PublishedStar(spark, root), [first])  # the old star, whole

    counts = {r.table_name: r for r in apply_delivery(spark, root, "second", second).collect()}
    assert all(r.rows_before + r.rows_added == r.rows_after and r.rows_added > 0 for r in counts.values())
    same_star(PublishedStar(spark, root), [first, second])
    assert all(r.rows_added == 0 for r in apply_delivery(spark, root, "second", second).collect())
    assert current_version(spark, root).number == 2

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "switch_version", stopped)
        with pytest.raises(KeyboardInterrupt):
            withdraw_delivery(spark, root, "first")
    for _ in range(2):
        counts = {r.table_name: r for r in withdraw_delivery(spark, root, "first").collect()}
        same_star(PublishedStar(spark, root), [second])
    assert all(r.rows_removed == 0 for r in counts.values())
    apply_delivery(spark, root, "first", first)
    same_star(PublishedStar(spark, root), [first, second])
    for name in ("second", "first"):
        withdraw_delivery(spark, root, name)
    assert not any(current_version(spark, root).tables.get(name) for name in CLEANERS)


def test_a_star_of_another_load_takes_no_delivery(spark, data_dir, tmp_path):
    publish_tables({"dim_users": spark.range(1)}, str(tmp_path))
    with pytest.raises(ValueError, match="not built by deliveries"):
        apply_delivery(spark, str(tmp_path), "first", RawStar(spark, f"{data_dir}/odd"))


def test_a_version_number_is_taken_once(spark, tmp_path):
    version = publish_tables({"t": spark.range(1)}, str(tmp_path))
    with pytest.raises(Superseded):
        switch_version(spark, str(tmp_path), version)
