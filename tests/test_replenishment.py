"""Transfer plans equal a step-by-step simulation of receivers drawing on donors."""

from __future__ import annotations

from collections import defaultdict

from depotline import catalog
from depotline.plans import gold
from tests.conftest import data_dir


def _step_by_step(rows):
    by_sku = defaultdict(list)
    for r in rows:
        by_sku[r.sku_id].append(r)
    moves = set()
    for sku, positions in by_sku.items():
        safe = {p.warehouse_id: p.reorder_point * 12 // 10 + 1 for p in positions}
        donors = sorted(([p.units_available - safe[p.warehouse_id], p.warehouse_id] for p in positions
                         if p.units_available > safe[p.warehouse_id]), key=lambda d: (-d[0], d[1]))
        left = {name: units for units, name in donors}
        for p in sorted((p for p in positions if p.alert_tier == "CRITICAL"), key=lambda p: (-p.revenue_at_risk, p.warehouse_id)):
            need = safe[p.warehouse_id] - p.units_available
            open_need = need
            for spare, name in donors:
                units = min(open_need, left[name])
                if units > 0:
                    moves.add((sku, name, p.warehouse_id, units, need, spare))
                    open_need, left[name] = open_need - units, left[name] - units
    return moves


def test_transfer_plan_equals_simulation(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        stock, cfg = catalog.stock_silver(spark, folder)
        day = catalog._newest_day(cfg)
        rows = gold.with_alert_measures(stock, cfg).filter(
            f"stock_snapshot_date = DATE '{day}' AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL "
            "AND reorder_point > 0 AND NOT dq_flag_null_units_on_hand").collect()
        got = [tuple(r) for r in catalog.warehouse_transfer_plan(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == _step_by_step(rows)
        assert got or scale == "odd"
