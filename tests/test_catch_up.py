"""Late and replaced files are loaded once, also after a stopped run."""

from __future__ import annotations

from pathlib import Path

import pytest

from depotline.plans import catch_up, raw
from depotline.schemas import STOCK, STOCK_COLUMNS, STOCK_FEED_SCHEMA
from depotline.sources.feeds import read_csv_feed


def _file(landing: Path, day: str, name: str, units: dict[str, int]) -> None:
    rows = [{"warehouse_id": "WH-1", "sku_id": sku, "units_on_hand": str(n), "stock_snapshot_date": "2026-08-03"} for sku, n in units.items()]
    lines = [",".join(STOCK_COLUMNS), *[",".join(r.get(c, "") for c in STOCK_COLUMNS) for r in rows]]
    (landing / day).mkdir(parents=True, exist_ok=True)
    (landing / day / name).write_text("\n".join(lines) + "\n")


def test_versions_of_files(spark, store, tmp_path, monkeypatch):
    read = []

    def reader(paths):
        read.append(sorted(Path(p).name for p in paths))
        return read_csv_feed(spark, paths, STOCK_FEED_SCHEMA)

    def run():
        return sorted(tuple(r)[1:] for r in catch_up.catch_up(store, STOCK, str(tmp_path), reader).collect())

    def table():
        return {r.sku_id: r.units_on_hand for r in raw.stored_rows(store, STOCK).collect()}

    _file(tmp_path, "2026-08-04", "a b.csv", {"S1": 1, "S2": 1})
    _file(tmp_path, "2026-08-04", "c.csv", {"S3": 1})
    _file(tmp_path, "2026-08-06", "d.csv", {"S1": 6})
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "readme.csv").write_text("not a landing date")
    assert [r[1:] for r in run()] == [("new", 2, 3, 2), ("new", 1, 1, 1)]
    assert table() == {"S1": 6, "S2": 1, "S3": 1}

    # A late file between two loads, and a replaced one that lost a row and gained another.
    _file(tmp_path, "2026-08-05", "late.csv", {"S1": 5, "S3": 5})
    _file(tmp_path, "2026-08-04", "a b.csv", {"S1": 10, "S4": 100, "S5": 1000})
    with monkeypatch.context() as stopped:
        stopped.setattr(catch_up, "_report", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert [r[1:] for r in run()] == [("replaced", 1, 3, 2), ("late", 1, 2, 1)]
    assert table() == {"S1": 6, "S3": 5, "S4": 100, "S5": 1000}
    assert run() == []
    assert read == [["a b.csv", "c.csv", "d.csv"], ["a b.csv", "late.csv"], ["a b.csv", "late.csv"]]
