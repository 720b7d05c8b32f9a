"""DuckDB SQL stating what the main models and reports return, over the landed tables.

Each constant is a complete query over the views ``stock_feed``,
``shipping_feed``, ``landing_lines``, ``supplier_lead_times`` and ``delivery_times``.  They restate the rules
independently of the Spark plans (windows and joins where the plans use
grouped maxima and single-pass aggregates), so the tests can compare the
two.  Percentages and ratios are written in integer arithmetic, which
rounds half up exactly as the Spark decimals do.
"""

from __future__ import annotations

from depotline.schemas import SHIPPING_COLUMNS, STOCK_COLUMNS

AS_OF = "DATE '2026-11-01'"
RUN_AT = "TIMESTAMPTZ '2026-11-01 02:30:00+00'"


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _norm(c: str) -> str:
    return f"upper(trim({c}, ' '))"


def _pct(n: str, d: str) -> str:
    return (f"CASE WHEN ({d}) > 0 THEN CAST(((20000 * CAST({n} AS HUGEINT) + ({d})) // (2 * ({d}))) AS DECIMAL(38,0))"
            f" / 100 END::DECIMAL(27,2)")


_AUDIT = ("landing_date AS _ingestion_date, timezone('UTC', CAST(landing_date AS TIMESTAMP) + INTERVAL 1 HOUR)"
          " AS _ingested_at, '{name}' AS _source_name, 'run_' || strftime(landing_date, '%Y%m%d') AS _pipeline_run_id")

_STOCK_TIE = [c for c in STOCK_COLUMNS if c != "last_counted_at"]
_SHIP_TIE = [c for c in SHIPPING_COLUMNS if c != "event_timestamp"]

RAW_STOCK_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {", ".join(STOCK_COLUMNS)}, {_AUDIT.format(name="warehouse_stock")},
    row_number() OVER (PARTITION BY warehouse_id, sku_id, stock_snapshot_date
                       ORDER BY landing_date DESC, last_counted_at DESC NULLS LAST, {_desc(_STOCK_TIE)}) AS rn
  FROM stock_feed) WHERE rn = 1
"""

RAW_SHIPPING_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {", ".join(SHIPPING_COLUMNS)}, {_AUDIT.format(name="shipping_events")},
    row_number() OVER (PARTITION BY shipment_id, order_id
                       ORDER BY event_timestamp DESC NULLS LAST, landing_date DESC, {_desc(_SHIP_TIE)}) AS rn
  FROM shipping_feed) WHERE rn = 1
"""

BRONZE_STOCK_SQL = f"""
WITH raw AS ({RAW_STOCK_SQL})
SELECT *, CAST(row_number() OVER (PARTITION BY warehouse_id, sku_id, stock_snapshot_date
       ORDER BY _ingested_at DESC, last_counted_at DESC NULLS LAST, {_desc(_STOCK_TIE)}) AS INTEGER) AS _row_num
FROM raw
"""

BRONZE_SHIPPING_SQL = f"""
WITH raw AS ({RAW_SHIPPING_SQL})
SELECT *, CAST(row_number() OVER (PARTITION BY shipment_id
       ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, {_desc(_SHIP_TIE)}) AS INTEGER) AS _row_num
FROM raw
"""


def _silver_stock(raw: str, on_order: str = "coalesce(units_on_order, 0)") -> str:
    return f"""
SELECT {_norm("warehouse_id")} AS warehouse_id, {_norm("sku_id")} AS sku_id, stock_snapshot_date,
  trim(product_name, ' ') AS product_name,
  {_norm("coalesce(category, 'UNCATEGORIZED')")} AS category,
  {_norm("supplier_id")} AS supplier_id,
  {_norm("coalesce(warehouse_zone, 'UNKNOWN')")} AS warehouse_zone,
  coalesce(units_on_hand, 0) AS units_on_hand, coalesce(units_reserved, 0) AS units_reserved,
  {on_order} AS units_on_order, coalesce(reorder_point, 0) AS reorder_point,
  coalesce(reorder_quantity, 0) AS reorder_quantity,
  CAST(coalesce(unit_cost, 0) AS DECIMAL(12,4)) AS unit_cost, CAST(coalesce(unit_price, 0) AS DECIMAL(12,4)) AS unit_price,
  greatest(coalesce(units_on_hand, 0) - coalesce(units_reserved, 0), 0) AS units_available,
  CAST(coalesce(units_on_hand, 0) * coalesce(unit_cost, 0) AS DECIMAL(33,4)) AS total_inventory_value,
  last_counted_at, _ingestion_date, _ingested_at, _source_name, _pipeline_run_id,
  units_on_hand IS NULL AS dq_flag_null_units_on_hand,
  (unit_cost IS NULL OR unit_cost = 0) AS dq_flag_missing_cost,
  (reorder_point IS NULL OR reorder_point = 0) AS dq_flag_missing_reorder_point,
  {RUN_AT} AS slv_updated_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY {_norm("warehouse_id")}, {_norm("sku_id")}, stock_snapshot_date
        ORDER BY _ingested_at DESC, last_counted_at DESC NULLS LAST, {_desc(_STOCK_TIE)}) AS rn
      FROM ({raw})) WHERE rn = 1
"""


SILVER_STOCK_SQL = _silver_stock(RAW_STOCK_SQL)

_SERVICE = """CASE WHEN service_level IS NULL THEN 'UNKNOWN'
  WHEN upper(trim(service_level, ' ')) IN ('NDD', 'NEXT_DAY', 'NEXT DAY', '1D', 'NEXTDAY', 'OVERNIGHT') THEN 'NDD'
  WHEN upper(trim(service_level, ' ')) IN ('2D', 'TWO_DAY', 'TWO DAY', '2DAY') THEN '2D'
  WHEN upper(trim(service_level, ' ')) IN ('STD', 'STANDARD', 'GROUND', 'ECONOMY') THEN 'STANDARD'
  ELSE upper(trim(service_level, ' ')) END"""

_STATUS = """CASE WHEN shipment_status IS NULL THEN 'UNKNOWN'
  WHEN upper(trim(shipment_status, ' ')) IN ('DELIVERED', 'DEL', 'COMPLETE', 'COMPLETED') THEN 'DELIVERED'
  WHEN upper(trim(shipment_status, ' ')) IN ('IN_TRANSIT', 'INTRANSIT', 'IN TRANSIT', 'SHIPPED') THEN 'IN_TRANSIT'
  WHEN upper(trim(shipment_status, ' ')) IN ('PENDING', 'PROCESSING', 'LABEL_CREATED') THEN 'PENDING'
  WHEN upper(trim(shipment_status, ' ')) IN ('FAILED', 'EXCEPTION', 'RETURNED', 'LOST') THEN 'EXCEPTION'
  ELSE upper(trim(shipment_status, ' ')) END"""


def _silver_shipping(raw: str) -> str:
    return f"""
SELECT shipment_id, order_id, warehouse_id, customer_id, sku_id, carrier_id, region,
  service_level_normalized, shipment_status_normalized, units_shipped, shipping_cost, ship_date,
  promised_delivery, actual_delivery, event_timestamp,
  (is_delivered AND actual_delivery IS NOT NULL AND promised_delivery IS NOT NULL
     AND actual_delivery <= promised_delivery) AS delivery_met_promise,
  is_delivered, days_late, _ingestion_date, _ingested_at, _source_name, _pipeline_run_id,
  dq_flag_missing_promised_delivery, dq_flag_missing_ship_date, dq_flag_zero_units_shipped, slv_updated_at
FROM (
  SELECT {", ".join(f"{_norm(c)} AS {c}" for c in
                    ["shipment_id", "order_id", "warehouse_id", "customer_id", "sku_id", "carrier_id", "region"])},
    {_SERVICE} AS service_level_normalized, {_STATUS} AS shipment_status_normalized,
    coalesce(units_shipped, 0) AS units_shipped, CAST(coalesce(shipping_cost, 0) AS DECIMAL(12,4)) AS shipping_cost,
    ship_date, promised_delivery, actual_delivery, event_timestamp,
    ({_STATUS} = 'DELIVERED' AND actual_delivery IS NOT NULL) AS is_delivered,
    CAST(actual_delivery - promised_delivery AS BIGINT) AS days_late,
    _ingestion_date, _ingested_at, _source_name, _pipeline_run_id,
    promised_delivery IS NULL AS dq_flag_missing_promised_delivery,
    ship_date IS NULL AS dq_flag_missing_ship_date,
    (units_shipped IS NULL OR units_shipped = 0) AS dq_flag_zero_units_shipped,
    {RUN_AT} AS slv_updated_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY {_norm("shipment_id")}
          ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, {_desc(_SHIP_TIE)}) AS rn
        FROM ({raw})) WHERE rn = 1)
"""


SILVER_SHIPPING_SQL = _silver_shipping(RAW_SHIPPING_SQL)


def _alerts(silver: str, since: str) -> str:
    a, o, r, q = "units_available", "units_on_order", "reorder_point", "reorder_quantity"
    return f"""
SELECT warehouse_id, sku_id, alert_date, product_name, category, supplier_id, warehouse_zone, region,
  units_on_hand, units_reserved, units_available, units_on_order, reorder_point, reorder_quantity,
  unit_cost, unit_price, total_inventory_value, alert_tier, suggested_reorder_qty, stock_coverage_ratio,
  revenue_at_risk, dq_flag_null_units_on_hand, dq_flag_missing_cost, dq_flag_missing_reorder_point, gld_updated_at
FROM (
  SELECT *, stock_snapshot_date AS alert_date, CAST(NULL AS VARCHAR) AS region,
    CASE WHEN {a} = 0 AND {o} = 0 THEN 'CRITICAL'
         WHEN {a} < {r} AND {r} > 0 AND {o} = 0 THEN 'CRITICAL'
         WHEN {a} <= {r} AND {r} > 0 AND {o} > 0 THEN 'WARNING'
         WHEN {r} > 0 AND {a} > {r} AND {a} * 100 <= {r} * 120 THEN 'WATCH'
         ELSE 'OK' END AS alert_tier,
    CAST(CASE WHEN {a} <= {r} AND {r} > 0 THEN coalesce(nullif({q}, 0), greatest(2 * {r} - {a}, 0)) ELSE 0 END
         AS BIGINT) AS suggested_reorder_qty,
    CASE WHEN {r} > 0 THEN CAST((200 * {a} + {r}) // (2 * {r}) AS DOUBLE) / 100 END AS stock_coverage_ratio,
    CAST(CASE WHEN {a} <= {r} AND {r} > 0 THEN unit_price * coalesce(nullif({q}, 0), {r}) ELSE 0 END
         AS DECIMAL(33,4)) AS revenue_at_risk,
    {RUN_AT} AS gld_updated_at
  FROM ({silver}) WHERE stock_snapshot_date >= {since})
WHERE alert_tier <> 'OK' OR dq_flag_null_units_on_hand OR dq_flag_missing_cost OR dq_flag_missing_reorder_point
"""


LOW_STOCK_ALERTS_SQL = _alerts(SILVER_STOCK_SQL, f"{AS_OF} - INTERVAL 90 DAY")

_GRAIN = "ship_date, warehouse_id, carrier_id, region, service_level_normalized"


def _scorecard(silver: str, since: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({silver}) WHERE ship_date >= {since}),
valid AS (
  SELECT {_GRAIN}, count(*) AS total_shipments, sum(units_shipped) AS total_units_shipped,
    CAST(sum(shipping_cost) AS DECIMAL(22,4)) AS total_shipping_cost,
    count(*) FILTER (WHERE is_delivered) AS delivered_count,
    count(*) FILTER (WHERE shipment_status_normalized = 'IN_TRANSIT') AS in_transit_count,
    count(*) FILTER (WHERE shipment_status_normalized = 'EXCEPTION') AS exception_count,
    count(*) FILTER (WHERE shipment_status_normalized = 'PENDING') AS pending_count,
    count(*) FILTER (WHERE delivery_met_promise) AS on_time_delivered_count,
    count(*) FILTER (WHERE service_level_normalized = 'NDD') AS ndd_total,
    count(*) FILTER (WHERE service_level_normalized = 'NDD' AND delivery_met_promise) AS ndd_on_time_count,
    count(*) FILTER (WHERE service_level_normalized = 'NDD' AND is_delivered AND NOT delivery_met_promise)
      AS ndd_late_count,
    count(*) FILTER (WHERE service_level_normalized = 'NDD' AND shipment_status_normalized = 'EXCEPTION')
      AS ndd_exception_count,
    avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late,
    max(days_late) AS max_days_late
  FROM s WHERE promised_delivery IS NOT NULL GROUP BY ALL),
excluded AS (
  SELECT {_GRAIN}, count(*) AS n FROM s WHERE promised_delivery IS NULL GROUP BY ALL)
SELECT v.ship_date, v.warehouse_id, v.carrier_id, v.region, v.service_level_normalized,
  v.total_shipments, v.total_units_shipped, v.total_shipping_cost, v.delivered_count, v.in_transit_count,
  v.exception_count, v.pending_count, v.on_time_delivered_count, v.ndd_total, v.ndd_on_time_count,
  v.ndd_late_count, v.ndd_exception_count, v.avg_days_late, v.max_days_late,
  CAST(v.total_shipping_cost AS DECIMAL(38,20)) / v.total_shipments AS avg_shipping_cost,
  {_pct("v.ndd_on_time_count", "v.ndd_total")} AS ndd_success_rate_pct,
  {_pct("v.on_time_delivered_count", "v.total_shipments")} AS on_time_rate_pct,
  {_pct("v.exception_count", "v.total_shipments")} AS exception_rate_pct,
  {_pct("v.delivered_count", "v.total_shipments")} AS delivery_rate_pct,
  CASE WHEN v.ndd_total = 0 THEN 'NO_NDD'
       WHEN {_pct("v.ndd_on_time_count", "v.ndd_total")} >= 95 THEN 'GREEN'
       WHEN {_pct("v.ndd_on_time_count", "v.ndd_total")} >= 85 THEN 'AMBER' ELSE 'RED' END AS ndd_performance_tier,
  {RUN_AT} AS gld_updated_at,
  coalesce(e.n, 0) AS dq_excluded_shipment_count
FROM valid v LEFT JOIN excluded e
  ON v.ship_date = e.ship_date AND v.warehouse_id = e.warehouse_id AND v.carrier_id = e.carrier_id
 AND v.region = e.region AND v.service_level_normalized = e.service_level_normalized
"""


NDD_SUCCESS_RATES_SQL = _scorecard(SILVER_SHIPPING_SQL, f"{AS_OF} - INTERVAL 90 DAY")

# -- reports -----------------------------------------------------------------------------------

WORKING_CAPITAL_DAILY_SQL = f"""
SELECT stock_snapshot_date, warehouse_id, category, CAST(sum(total_inventory_value) AS DECIMAL(38,4)) AS inventory_value,
  sum(units_on_hand) AS units_on_hand, count(*) AS positions,
  count(*) FILTER (WHERE units_on_hand < 0) AS negative_positions,
  count(*) FILTER (WHERE dq_flag_missing_cost) AS missing_cost_positions
FROM ({SILVER_STOCK_SQL}) GROUP BY ALL
"""

REVENUE_AT_RISK_EXPOSURE_SQL = f"""
SELECT alert_date, supplier_id,
  count(*) FILTER (WHERE alert_tier = 'CRITICAL') AS critical_count,
  count(*) FILTER (WHERE alert_tier = 'WARNING') AS warning_count,
  count(*) FILTER (WHERE alert_tier = 'WATCH') AS watch_count,
  CAST(sum(revenue_at_risk) AS DECIMAL(38,4)) AS revenue_at_risk_total,
  CAST(sum(suggested_reorder_qty * unit_cost) AS DECIMAL(38,4)) AS reorder_spend
FROM ({LOW_STOCK_ALERTS_SQL}) GROUP BY ALL
"""

DAILY_ALERT_SUMMARY_SQL = f"""
SELECT alert_tier, count(*) AS alert_count, CAST(sum(revenue_at_risk) AS DECIMAL(38,4)) AS revenue_at_risk_total
FROM ({LOW_STOCK_ALERTS_SQL}) WHERE alert_date = DATE '2026-10-31' GROUP BY ALL ORDER BY alert_tier
"""

SUPPLIER_LOW_STOCK_SCORECARD_SQL = f"""
SELECT supplier_id,
  count(*) FILTER (WHERE alert_tier = 'CRITICAL') AS critical_rows,
  count(*) FILTER (WHERE alert_tier = 'WARNING') AS warning_rows,
  count(*) FILTER (WHERE alert_tier = 'WATCH') AS watch_rows,
  count(DISTINCT CASE WHEN alert_tier IN ('CRITICAL', 'WARNING', 'WATCH')
        THEN coalesce(warehouse_id, chr(0)) || chr(1) || coalesce(sku_id, chr(0)) END) AS positions_alerted,
  count(*) FILTER (WHERE alert_tier = 'CRITICAL' AND units_on_order = 0) AS critical_without_order,
  CAST(sum(revenue_at_risk) AS DECIMAL(38,4)) AS revenue_at_risk_total
FROM ({LOW_STOCK_ALERTS_SQL}) GROUP BY ALL
"""

TOP_ALERTS_PER_WAREHOUSE_SQL = f"""
SELECT warehouse_id, position, sku_id, alert_tier, revenue_at_risk, suggested_reorder_qty, units_available FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY warehouse_id ORDER BY revenue_at_risk DESC, sku_id ASC NULLS LAST)
         AS INTEGER) AS position
  FROM ({LOW_STOCK_ALERTS_SQL})
  WHERE alert_date = DATE '2026-10-31' AND alert_tier IN ('CRITICAL', 'WARNING'))
WHERE position <= 10
"""

UNSCORABLE_SHIPMENTS_SQL = f"""
SELECT {_GRAIN},
  count(*) FILTER (WHERE ship_date IS NULL OR promised_delivery IS NULL) AS dq_excluded_count,
  count(*) FILTER (WHERE ship_date IS NULL) AS missing_ship_date_count,
  count(*) FILTER (WHERE promised_delivery IS NULL) AS missing_promise_count
FROM ({SILVER_SHIPPING_SQL}) GROUP BY ALL HAVING dq_excluded_count > 0
"""

CARRIER_TRANSIT_TIME_SQL = f"""
SELECT carrier_id, service_level_normalized, count(*) AS delivered,
  CAST(min(actual_delivery - ship_date) AS INTEGER) AS min_transit_days,
  CAST(max(actual_delivery - ship_date) AS INTEGER) AS max_transit_days,
  avg(actual_delivery - ship_date) AS avg_transit_days,
  count(*) FILTER (WHERE days_late > 0) AS late_deliveries
FROM ({SILVER_SHIPPING_SQL}) WHERE is_delivered AND ship_date IS NOT NULL GROUP BY ALL
"""

CARRIER_PERIOD_REVIEW_SQL = f"""
SELECT carrier_id, quarter_start, service_level_normalized, total_shipments, delivered_count,
  on_time_delivered_count, exception_count, ndd_total, ndd_on_time_count,
  {_pct("ndd_on_time_count", "ndd_total")} AS ndd_success_rate_pct,
  {_pct("on_time_delivered_count", "total_shipments")} AS on_time_rate_pct,
  {_pct("exception_count", "total_shipments")} AS exception_rate_pct,
  CASE WHEN ndd_total = 0 THEN 'NO_NDD' WHEN {_pct("ndd_on_time_count", "ndd_total")} >= 95 THEN 'GREEN'
       WHEN {_pct("ndd_on_time_count", "ndd_total")} >= 85 THEN 'AMBER' ELSE 'RED' END AS ndd_performance_tier
FROM (
  SELECT carrier_id, CAST(date_trunc('quarter', ship_date) AS DATE) AS quarter_start, service_level_normalized,
    count(*) AS total_shipments, count(*) FILTER (WHERE is_delivered) AS delivered_count,
    count(*) FILTER (WHERE delivery_met_promise) AS on_time_delivered_count,
    count(*) FILTER (WHERE shipment_status_normalized = 'EXCEPTION') AS exception_count,
    count(*) FILTER (WHERE service_level_normalized = 'NDD') AS ndd_total,
    count(*) FILTER (WHERE service_level_normalized = 'NDD' AND delivery_met_promise) AS ndd_on_time_count
  FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL AND promised_delivery IS NOT NULL GROUP BY ALL)
"""

VOCABULARY_MAPPING_REPORT_SQL = f"""
SELECT 'service_level' AS column_name, service_level AS raw_value, {_SERVICE} AS normalized_value,
  coalesce(upper(trim(service_level, ' ')) IN ('NDD', 'NEXT_DAY', 'NEXT DAY', '1D', 'NEXTDAY', 'OVERNIGHT', '2D',
    'TWO_DAY', 'TWO DAY', '2DAY', 'STD', 'STANDARD', 'GROUND', 'ECONOMY'), false) AS mapped, count(*) AS row_count
FROM shipping_feed GROUP BY ALL
UNION ALL
SELECT 'shipment_status', shipment_status, {_STATUS},
  coalesce(upper(trim(shipment_status, ' ')) IN ('DELIVERED', 'DEL', 'COMPLETE', 'COMPLETED', 'IN_TRANSIT',
    'INTRANSIT', 'IN TRANSIT', 'SHIPPED', 'PENDING', 'PROCESSING', 'LABEL_CREATED', 'FAILED', 'EXCEPTION',
    'RETURNED', 'LOST'), false), count(*)
FROM shipping_feed GROUP BY ALL
"""

LATE_ARRIVING_ROWS_SQL = """
SELECT 'warehouse_stock' AS feed, landing_date, CAST(landing_date - stock_snapshot_date AS INTEGER) AS lag_days,
  count(*) AS row_count FROM stock_feed GROUP BY ALL
UNION ALL
SELECT 'shipping_events', landing_date,
  CAST(landing_date - CAST(timezone('UTC', event_timestamp) AS DATE) AS INTEGER), count(*)
FROM shipping_feed GROUP BY ALL
"""

QUARANTINE_INVALID_STOCK_ROWS_SQL = """
SELECT *, list_filter([CASE WHEN warehouse_id IS NULL THEN 'null_warehouse_id' END,
                       CASE WHEN sku_id IS NULL THEN 'null_sku_id' END,
                       CASE WHEN stock_snapshot_date IS NULL THEN 'null_stock_snapshot_date' END], lambda x: x IS NOT NULL)
       AS reasons
FROM stock_feed WHERE warehouse_id IS NULL OR sku_id IS NULL OR stock_snapshot_date IS NULL
"""

QUARANTINE_INVALID_SHIPPING_ROWS_SQL = """
SELECT *, list_filter([CASE WHEN shipment_id IS NULL THEN 'null_shipment_id' END,
                       CASE WHEN order_id IS NULL THEN 'null_order_id' END,
                       CASE WHEN warehouse_id IS NULL THEN 'null_warehouse_id' END,
                       CASE WHEN sku_id IS NULL THEN 'null_sku_id' END,
                       CASE WHEN event_timestamp IS NULL THEN 'null_event_timestamp' END], lambda x: x IS NOT NULL)
       AS reasons
FROM shipping_feed
WHERE shipment_id IS NULL OR order_id IS NULL OR warehouse_id IS NULL OR sku_id IS NULL OR event_timestamp IS NULL
"""

BATCH_COUNT_HISTORY_SQL = """
WITH k AS (SELECT feed, landing_date, key, count(*) AS n,
                  min(landing_date) OVER (PARTITION BY feed, key) AS first_day
           FROM (SELECT 'warehouse_stock' AS feed, landing_date,
                        [warehouse_id, sku_id, CAST(stock_snapshot_date AS VARCHAR)] AS key FROM stock_feed
                 UNION ALL
                 SELECT 'shipping_events', landing_date, [shipment_id, order_id] FROM shipping_feed)
           GROUP BY feed, landing_date, key)
SELECT feed, landing_date, sum(n)::BIGINT AS rows_read, (sum(n) - count(*))::BIGINT AS duplicates_removed,
  count(*) AS rows_ingested, count(*) FILTER (WHERE first_day < landing_date) AS keys_updated,
  count(*) FILTER (WHERE first_day >= landing_date) AS keys_inserted
FROM k GROUP BY ALL
"""

CSV_HEADER_DRIFT_CHECK_SQL = f"""
SELECT source_file, CAST(len(names) AS BIGINT) AS columns_found,
  CAST(list_filter(range(1, 16), lambda p: p > len(names) OR names[p] <> declared[p]) AS INTEGER[]) AS mismatched_positions,
  len(names) = 15 AND len(list_filter(range(1, 16), lambda p: p > len(names) OR names[p] <> declared[p])) = 0 AS header_ok
FROM (SELECT source_file, string_split(line, ',') AS names, {[c for c in STOCK_COLUMNS]} AS declared
      FROM landing_lines WHERE feed = 'warehouse_stock' AND line_no = 1)
"""

_NEWEST = "DATE '2026-10-31'"

REGIONAL_DELIVERY_PERFORMANCE_SQL = f"""
SELECT region, week_start, total_shipments, delivered_count, on_time_delivered_count, exception_count, ndd_total,
  ndd_on_time_count, {_pct("on_time_delivered_count", "total_shipments")} AS on_time_rate_pct,
  {_pct("delivered_count", "total_shipments")} AS delivery_rate_pct,
  {_pct("ndd_on_time_count", "ndd_total")} AS ndd_success_rate_pct, avg_days_late
FROM (
  SELECT region, CAST(date_trunc('week', ship_date) AS DATE) AS week_start, count(*) AS total_shipments,
    count(*) FILTER (WHERE is_delivered) AS delivered_count,
    count(*) FILTER (WHERE delivery_met_promise) AS on_time_delivered_count,
    count(*) FILTER (WHERE shipment_status_normalized = 'EXCEPTION') AS exception_count,
    count(*) FILTER (WHERE service_level_normalized = 'NDD') AS ndd_total,
    count(*) FILTER (WHERE service_level_normalized = 'NDD' AND delivery_met_promise) AS ndd_on_time_count,
    avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late
  FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL AND promised_delivery IS NOT NULL GROUP BY ALL)
"""

CUSTOMER_DELIVERY_EXPERIENCE_SQL = f"""
SELECT customer_id, count(*) AS total_shipments, count(*) FILTER (WHERE is_delivered) AS delivered_count,
  count(*) FILTER (WHERE delivery_met_promise) AS on_time_delivered_count,
  count(*) FILTER (WHERE is_delivered AND NOT delivery_met_promise) AS late_delivered_count,
  count(*) FILTER (WHERE shipment_status_normalized = 'EXCEPTION') AS exception_count,
  coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))), []) AS regions,
  {_pct("count(*) FILTER (WHERE delivery_met_promise)", "count(*)")} AS on_time_rate_pct
FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL AND promised_delivery IS NOT NULL GROUP BY ALL
"""

CARRIER_COST_REPORT_SQL = f"""
SELECT carrier_id, service_level_normalized, month_start, shipments, units, total_cost,
  CASE WHEN units <> 0 THEN CAST(total_cost AS DOUBLE) / units END AS cost_per_unit,
  CAST(total_cost AS DOUBLE) / shipments AS cost_per_shipment
FROM (SELECT carrier_id, service_level_normalized, CAST(date_trunc('month', ship_date) AS DATE) AS month_start,
        count(*) AS shipments, sum(units_shipped) AS units, CAST(sum(shipping_cost) AS DECIMAL(22,4)) AS total_cost
      FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL GROUP BY ALL)
"""

SERVICE_LEVEL_MIX_SQL = f"""
SELECT warehouse_id, week_start, shipments, ndd, two_day, standard, unknown,
  shipments - ndd - two_day - standard - unknown AS other, {_pct("ndd", "shipments")} AS ndd_share_pct
FROM (SELECT warehouse_id, CAST(date_trunc('week', ship_date) AS DATE) AS week_start, count(*) AS shipments,
        count(*) FILTER (WHERE service_level_normalized = 'NDD') AS ndd,
        count(*) FILTER (WHERE service_level_normalized = '2D') AS two_day,
        count(*) FILTER (WHERE service_level_normalized = 'STANDARD') AS standard,
        count(*) FILTER (WHERE service_level_normalized = 'UNKNOWN') AS unknown
      FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL GROUP BY ALL)
"""

STALE_SHIPMENTS_SQL = f"""
SELECT shipment_id, shipment_status_normalized, carrier_id, warehouse_id, event_timestamp AS last_event_at,
  epoch_us({RUN_AT} - event_timestamp) / 3600000000.0 AS hours_since_last_event, promised_delivery,
  CAST({AS_OF} - promised_delivery AS INTEGER) AS days_past_promise
FROM ({SILVER_SHIPPING_SQL})
WHERE shipment_status_normalized NOT IN ('DELIVERED', 'EXCEPTION') AND event_timestamp IS NOT NULL
  AND event_timestamp <= {RUN_AT} - INTERVAL 72 HOUR
"""

CARRIER_SLA_BREACHES_SQL = f"""
WITH scans AS (SELECT {_norm("shipment_id")} AS id, actual_delivery AS day FROM shipping_feed WHERE {_STATUS} = 'DELIVERED'),
due AS (
  SELECT *, EXISTS (SELECT 1 FROM scans WHERE id = shipment_id) AS scanned,
    EXISTS (SELECT 1 FROM scans WHERE id = shipment_id AND day IS NOT NULL) AS dated,
    EXISTS (SELECT 1 FROM scans WHERE id = shipment_id AND day <= promised_delivery) AS kept
  FROM ({SILVER_SHIPPING_SQL})
  WHERE shipment_id IS NOT NULL AND ship_date IS NOT NULL AND promised_delivery < {AS_OF})
SELECT carrier_id, promised_delivery, count(*) AS shipments_due, count(*) FILTER (NOT kept) AS breached,
  count(*) FILTER (NOT kept AND dated) AS delivered_late, count(*) FILTER (scanned AND NOT dated) AS delivery_undated,
  count(*) FILTER (NOT scanned) AS undelivered,
  CAST(sum(shipping_cost) FILTER (NOT kept) AS DECIMAL(22,4)) AS breached_shipping_cost
FROM due GROUP BY ALL HAVING breached > 0
"""

WAREHOUSE_STOCK_HEALTH_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN units_available = 0 AND units_on_order = 0 THEN 'CRITICAL'
         WHEN units_available < reorder_point AND reorder_point > 0 AND units_on_order = 0 THEN 'CRITICAL'
         WHEN units_available <= reorder_point AND reorder_point > 0 AND units_on_order > 0 THEN 'WARNING'
         WHEN reorder_point > 0 AND units_available > reorder_point AND units_available * 100 <= reorder_point * 120
           THEN 'WATCH' ELSE 'OK' END AS tier
  FROM ({SILVER_STOCK_SQL}))
SELECT warehouse_id, stock_snapshot_date, count(*) AS positions,
  count(*) FILTER (WHERE tier = 'CRITICAL') AS critical, count(*) FILTER (WHERE tier = 'WARNING') AS warning,
  count(*) FILTER (WHERE tier = 'WATCH') AS watch, count(*) FILTER (WHERE tier = 'OK') AS ok,
  {_pct("count(*) FILTER (WHERE units_available = 0)", "count(*)")} AS stockout_pct,
  count(*) FILTER (WHERE dq_flag_null_units_on_hand OR dq_flag_missing_cost OR dq_flag_missing_reorder_point)
    AS flagged
FROM t GROUP BY ALL
"""

DAYS_OF_COVER_SQL = f"""
WITH shipped AS (
  SELECT warehouse_id, sku_id, sum(units_shipped) AS units FROM ({SILVER_SHIPPING_SQL})
  WHERE ship_date BETWEEN {_NEWEST} - INTERVAL 27 DAY AND {_NEWEST} GROUP BY ALL)
SELECT s.warehouse_id, s.sku_id, s.units_available, coalesce(h.units, 0) AS units_shipped_28d,
  coalesce(h.units, 0) / 28.0 AS avg_daily_units,
  CASE WHEN coalesce(h.units, 0) <> 0 THEN s.units_available / (h.units / 28.0) END AS days_of_cover,
  s.units_available <= s.reorder_point AS below_reorder
FROM ({SILVER_STOCK_SQL}) s LEFT JOIN shipped h ON s.warehouse_id = h.warehouse_id AND s.sku_id = h.sku_id
WHERE s.stock_snapshot_date = {_NEWEST}
"""

STOCK_POSITION_AS_OF_SQL = f"""
SELECT warehouse_id, sku_id, stock_snapshot_date, units_on_hand, units_reserved, units_available, units_on_order,
  reorder_point, CAST(DATE '2026-09-15' - stock_snapshot_date AS INTEGER) AS days_since_snapshot
FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date DESC) AS pos
      FROM ({_silver_stock(RAW_STOCK_SQL.replace("FROM stock_feed", "FROM stock_feed WHERE landing_date <= DATE '2026-09-15'"))})
      WHERE stock_snapshot_date <= DATE '2026-09-15')
WHERE pos = 1
"""

SHIPMENT_STATE_AS_OF_SQL = f"""
SELECT shipment_id, shipment_status_normalized, event_timestamp, ship_date, promised_delivery, actual_delivery,
  carrier_id, is_delivered, delivery_met_promise
FROM ({_silver_shipping(RAW_SHIPPING_SQL.replace("FROM shipping_feed", "FROM shipping_feed WHERE landing_date <= DATE '2026-10-15'"))})
"""

ORDER_DELIVERY_STATUS_SQL = f"""
SELECT {_norm("order_id")} AS order_id, {_norm("shipment_id")} AS shipment_id, {_STATUS} AS shipment_status_normalized,
  ship_date, promised_delivery, actual_delivery,
  ({_STATUS} = 'DELIVERED' AND actual_delivery IS NOT NULL) AS is_delivered,
  coalesce({_STATUS} = 'DELIVERED' AND actual_delivery IS NOT NULL AND actual_delivery <= promised_delivery, false)
    AS delivery_met_promise,
  event_timestamp AS last_event_at
FROM (SELECT *, row_number() OVER (PARTITION BY {_norm("order_id")}
        ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, {_desc(_SHIP_TIE)}) AS rn
      FROM ({RAW_SHIPPING_SQL}) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

SHIPMENT_STATUS_TIMELINE_SQL = f"""
WITH scans AS (
  SELECT {_norm("shipment_id")} AS shipment_id, event_timestamp, {_STATUS} AS shipment_status_normalized,
    min(landing_date) AS first_landing_date
  FROM shipping_feed WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL)
SELECT shipment_id, event_timestamp, shipment_status_normalized,
  CAST(row_number() OVER w AS INTEGER) AS seq,
  coalesce(lag(shipment_status_normalized) OVER w <> shipment_status_normalized, true) AS status_changed,
  first_landing_date
FROM scans WINDOW w AS (PARTITION BY shipment_id ORDER BY event_timestamp, shipment_status_normalized)
"""

SOURCE_FRESHNESS_SQL = f"""
SELECT table_name, max_loaded_at, epoch_us({RUN_AT} - max_loaded_at) / 3600000000.0 AS age_hours,
  CASE WHEN max_loaded_at IS NULL OR epoch_us({RUN_AT} - max_loaded_at) / 3600000000.0 > 26 THEN 'error'
       WHEN epoch_us({RUN_AT} - max_loaded_at) / 3600000000.0 > 14 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT 'raw_warehouse_stock' AS table_name, max(_ingested_at) AS max_loaded_at FROM ({RAW_STOCK_SQL})
      UNION ALL SELECT 'raw_shipping_events', max(_ingested_at) FROM ({RAW_SHIPPING_SQL}))
"""

NDD_MONITOR_SQL = f"""
SELECT carrier_id, warehouse_id, ndd_success_rate_pct, ndd_performance_tier
FROM ({NDD_SUCCESS_RATES_SQL})
WHERE ship_date = DATE '2026-10-30' AND service_level_normalized = 'NDD'
ORDER BY ndd_success_rate_pct ASC NULLS FIRST
"""

def _unpivot(feed: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{feed}' AS feed, '{c}' AS column_name, {c} AS raw_value FROM {table}"
                              for c in cols)


KEY_VARIANT_REPORT_SQL = f"""
SELECT feed, column_name, {_norm("raw_value")} AS normalized_value, count(DISTINCT raw_value) AS raw_spellings,
  count(*) AS rows_total, count(*) FILTER (WHERE raw_value <> {_norm("raw_value")}) AS rows_not_normalized
FROM ({_unpivot("warehouse_stock", "stock_feed", ["warehouse_id", "sku_id", "supplier_id"])} UNION ALL
      {_unpivot("shipping_events", "shipping_feed",
                ["shipment_id", "order_id", "warehouse_id", "customer_id", "sku_id", "carrier_id", "region"])})
WHERE raw_value IS NOT NULL GROUP BY ALL HAVING rows_not_normalized > 0
"""


def _duplicates(feed: str, table: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"""
SELECT '{feed}' AS feed, source_file, landing_date, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
  (sum(n) - count(*))::BIGINT AS repeats_within_file,
  count(*) FILTER (WHERE first_day < landing_date) AS repeats_of_earlier_days
FROM (SELECT source_file, landing_date, count(*) AS n,
        min(landing_date) OVER (PARTITION BY {c}) AS first_day
      FROM {table} GROUP BY source_file, landing_date, {c})
GROUP BY ALL"""


DUPLICATE_LINE_REPORT_SQL = (_duplicates("warehouse_stock", "stock_feed", STOCK_COLUMNS) + " UNION ALL "
                             + _duplicates("shipping_events", "shipping_feed", SHIPPING_COLUMNS))


def _null_rates(feed: str, table: str, key: list[str], order: list[str], checked: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in checked)
    rows = " UNION ALL ".join(f"SELECT '{feed}' AS feed, landing_date, '{c}' AS column_name, total_rows, "
                              f"n_{c} AS null_count FROM agg" for c in checked)
    return f"""
(WITH batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY landing_date, {", ".join(key)}
                 ORDER BY {_desc(order)}) AS rn FROM {table}) WHERE rn = 1),
agg AS (SELECT landing_date, count(*) AS total_rows, {counts} FROM batch GROUP BY landing_date)
SELECT feed, landing_date, column_name, total_rows, null_count, null_count / total_rows AS null_rate,
  null_count / total_rows > 0.05 AS warn FROM ({rows}))"""


NULL_RATE_HISTORY_SQL = (
    _null_rates("warehouse_stock", "stock_feed", ["warehouse_id", "sku_id", "stock_snapshot_date"],
                ["last_counted_at", *_STOCK_TIE], ["warehouse_id", "sku_id", "units_on_hand", "stock_snapshot_date"])
    + " UNION ALL " +
    _null_rates("shipping_events", "shipping_feed", ["shipment_id", "order_id"], ["event_timestamp", *_SHIP_TIE],
                ["shipment_id", "order_id", "warehouse_id", "sku_id"]))


def _tests(table: str, source: str, not_null: list[str], accepted: dict[str, list[str]]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'not_null' AS test_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM ({source})" for c in not_null]
    parts += [f"SELECT '{table}', 'accepted_values', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
              f"({', '.join(repr(v) for v in vs)})) FROM ({source})" for c, vs in accepted.items()]
    return " UNION ALL ".join(parts)


DECLARED_DATA_TESTS_SQL = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + \
    " UNION ALL ".join([
        _tests("raw_warehouse_stock", RAW_STOCK_SQL, ["warehouse_id", "sku_id", "stock_snapshot_date"], {}),
        _tests("raw_shipping_events", RAW_SHIPPING_SQL, ["shipment_id", "order_id", "event_timestamp"], {}),
        _tests("gld_low_stock_alerts", LOW_STOCK_ALERTS_SQL,
               ["warehouse_id", "sku_id", "alert_date", "alert_tier", "units_available", "suggested_reorder_qty"],
               {"alert_tier": ["CRITICAL", "WARNING", "WATCH"]}),
        _tests("gld_ndd_success_rates", NDD_SUCCESS_RATES_SQL,
               ["ship_date", "warehouse_id", "carrier_id", "service_level_normalized", "total_shipments"],
               {"service_level_normalized": ["NDD", "2D", "STANDARD", "UNKNOWN"],
                "ndd_performance_tier": ["GREEN", "AMBER", "RED", "NO_NDD"]}),
    ]) + ")"

_TIER = """CASE WHEN units_available = 0 AND units_on_order = 0 THEN 'CRITICAL'
  WHEN units_available < reorder_point AND reorder_point > 0 AND units_on_order = 0 THEN 'CRITICAL'
  WHEN units_available <= reorder_point AND reorder_point > 0 AND units_on_order > 0 THEN 'WARNING'
  WHEN reorder_point > 0 AND units_available > reorder_point AND units_available * 100 <= reorder_point * 120
    THEN 'WATCH' ELSE 'OK' END"""
_SEV = "CASE {t} WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 WHEN 'WATCH' THEN 1 ELSE 0 END"

ALERT_TRANSITIONS_SQL = f"""
SELECT warehouse_id, sku_id, snapshot_date, previous_date, previous_tier, alert_tier,
  CASE WHEN previous_tier = 'OK' THEN 'new' WHEN alert_tier = 'OK' THEN 'resolved'
       WHEN {_SEV.format(t="alert_tier")} > {_SEV.format(t="previous_tier")} THEN 'escalated' ELSE 'deescalated' END
    AS change
FROM (SELECT warehouse_id, sku_id, stock_snapshot_date AS snapshot_date, {_TIER} AS alert_tier,
        lag(stock_snapshot_date) OVER w AS previous_date, lag({_TIER}) OVER w AS previous_tier
      FROM ({SILVER_STOCK_SQL}) WHERE stock_snapshot_date IS NOT NULL
      WINDOW w AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date))
WHERE previous_date IS NOT NULL AND alert_tier <> previous_tier
"""

SKU_SHIPPING_VELOCITY_SQL = f"""
SELECT sku_id, ship_date, shipments, units,
  sum(units) OVER (PARTITION BY sku_id ORDER BY ship_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS units_7d,
  sum(units) OVER (PARTITION BY sku_id ORDER BY ship_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    / 7.0 AS avg_daily_units_7d
FROM (SELECT sku_id, ship_date, count(*) AS shipments, sum(units_shipped) AS units
      FROM ({SILVER_SHIPPING_SQL}) WHERE ship_date IS NOT NULL GROUP BY ALL)
"""

WORST_NDD_LANES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rate_pct, ndd_total DESC, warehouse_id NULLS LAST, carrier_id NULLS LAST,
         region NULLS LAST) AS INTEGER) AS position, warehouse_id, carrier_id, region, ndd_total, ndd_on_time, rate_pct
FROM (SELECT warehouse_id, carrier_id, region, count(*) AS ndd_total,
        count(*) FILTER (WHERE delivery_met_promise) AS ndd_on_time,
        {_pct("count(*) FILTER (WHERE delivery_met_promise)", "count(*)")} AS rate_pct
      FROM ({SILVER_SHIPPING_SQL})
      WHERE ship_date BETWEEN DATE '2026-10-04' AND {_NEWEST} AND promised_delivery IS NOT NULL
        AND service_level_normalized = 'NDD'
      GROUP BY ALL HAVING count(*) >= 20)
ORDER BY position LIMIT 10
"""

_KEPT_SHIPPING = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_norm("shipment_id")}
  ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, {_desc(_SHIP_TIE)}) AS rn FROM ({RAW_SHIPPING_SQL}))
WHERE rn = 1"""

EXCEPTION_REPORT_SQL = f"""
SELECT ship_date, carrier_id, region, shipments, exceptions, {_pct("exceptions", "shipments")} AS exception_rate_pct,
  raw_codes
FROM (SELECT ship_date, {_norm("carrier_id")} AS carrier_id, {_norm("region")} AS region, count(*) AS shipments,
        count(*) FILTER (WHERE {_STATUS} = 'EXCEPTION') AS exceptions,
        list_sort(list_distinct(list(shipment_status) FILTER (WHERE {_STATUS} = 'EXCEPTION'))) AS raw_codes
      FROM ({_KEPT_SHIPPING}) WHERE ship_date IS NOT NULL GROUP BY ALL)
WHERE exceptions > 0
"""

MULTI_ORDER_SHIPMENTS_SQL = f"""
WITH per_order AS (
  SELECT s, o, units_shipped FROM (
    SELECT {_norm("shipment_id")} AS s, {_norm("order_id")} AS o, units_shipped,
      row_number() OVER (PARTITION BY {_norm("shipment_id")}, {_norm("order_id")}
        ORDER BY event_timestamp DESC NULLS LAST, _ingested_at DESC, {_desc(_SHIP_TIE)}) AS rn
    FROM ({RAW_SHIPPING_SQL}) WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL) WHERE rn = 1),
multi AS (SELECT s, count(*) AS order_count, list_sort(list(o)) AS orders,
                 sum(coalesce(units_shipped, 0))::BIGINT AS total_units
          FROM per_order GROUP BY s HAVING count(*) >= 2)
SELECT m.s AS shipment_id, order_count, orders, total_units, v.units_shipped AS silver_units,
  total_units - v.units_shipped AS units_not_in_silver
FROM multi m LEFT JOIN ({SILVER_SHIPPING_SQL}) v ON v.shipment_id = m.s
"""

STOCKOUT_STREAKS_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_STOCK_SQL}) WHERE stock_snapshot_date IS NOT NULL),
z AS (SELECT warehouse_id, sku_id, stock_snapshot_date AS d,
        stock_snapshot_date - CAST(row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)
          AS INTEGER) AS island
      FROM s WHERE units_available = 0),
latest AS (SELECT warehouse_id, sku_id, max(stock_snapshot_date) AS latest FROM s GROUP BY ALL)
SELECT r.warehouse_id, r.sku_id, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS days,
  end_date = l.latest AS ongoing
FROM (SELECT warehouse_id, sku_id, min(d) AS start_date, max(d) AS end_date FROM z GROUP BY warehouse_id, sku_id, island) r
JOIN latest l ON r.warehouse_id IS NOT DISTINCT FROM l.warehouse_id AND r.sku_id IS NOT DISTINCT FROM l.sku_id
"""

SKU_ATTRIBUTE_HISTORY_SQL = f"""
WITH s AS (SELECT warehouse_id, sku_id, category, supplier_id, stock_snapshot_date FROM ({SILVER_STOCK_SQL})
           WHERE stock_snapshot_date IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(category) OVER w IS NOT DISTINCT FROM category
                      AND lag(supplier_id) OVER w IS NOT DISTINCT FROM supplier_id
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS start,
             max(stock_snapshot_date) OVER (PARTITION BY warehouse_id, sku_id) AS latest
      FROM s WINDOW w AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)),
r AS (SELECT *, sum(start) OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT warehouse_id, sku_id, category, supplier_id, min(stock_snapshot_date) AS valid_from,
  max(stock_snapshot_date) AS valid_to, max(stock_snapshot_date) = max(latest) AS is_current
FROM r GROUP BY warehouse_id, sku_id, run, category, supplier_id
"""

RESOLVE_LANDING_FILES_SQL = """
WITH files AS (SELECT DISTINCT 'warehouse_stock' AS feed, source_file FROM stock_feed
               UNION SELECT DISTINCT 'shipping_events', source_file FROM shipping_feed),
tagged AS (SELECT feed, source_file,
             TRY_CAST(nullif(regexp_extract(source_file, '(^|/)landing/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 3), '')
                      AS DATE) AS d,
             regexp_matches(source_file, '(^|/)landing/([^/]+)/[^/]+$') AS is_base FROM files),
bounds AS (SELECT min(landing_date) AS lo, max(landing_date) AS hi FROM
           (SELECT landing_date FROM stock_feed UNION ALL SELECT landing_date FROM shipping_feed)),
days AS (SELECT f.feed, CAST(g.generate_series AS DATE) AS load_date
         FROM (SELECT DISTINCT feed FROM files) f, bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g),
dated AS (SELECT t.feed, t.d AS load_date, t.source_file FROM tagged t, bounds WHERE t.d BETWEEN bounds.lo AND bounds.hi)
SELECT feed, load_date, source_file, false AS used_fallback FROM dated
UNION ALL
SELECT d.feed, d.load_date, t.source_file, true
FROM days d JOIN tagged t ON t.feed = d.feed AND t.d IS NULL AND t.is_base
WHERE NOT EXISTS (SELECT 1 FROM dated x WHERE x.feed = d.feed AND x.load_date = d.load_date)
"""

INCREMENTAL_STOCK_REFRESH_SQL = f"""
SELECT * EXCLUDE (gld_updated_at) FROM ({_alerts(SILVER_STOCK_SQL, "DATE '0001-01-01'")})
"""

INCREMENTAL_DELIVERY_REFRESH_SQL = f"""
SELECT * EXCLUDE (gld_updated_at) FROM ({_scorecard(SILVER_SHIPPING_SQL, "DATE '2026-08-02'")})
"""



def _json_value(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    typ = f"json_type(line, {path})"
    text = f"json_extract_string(line, {path})"
    if kind == "bigint":
        return f"CASE WHEN ok AND {typ} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"
    if kind == "decimal":
        return (f"CASE WHEN ok AND {typ} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({text} AS DECIMAL(12,4))"
                f" = TRY_CAST({text} AS DECIMAL(38,18)) THEN TRY_CAST({text} AS DECIMAL(12,4)) END")
    if kind == "date":
        return (f"CASE WHEN ok AND {typ} = 'VARCHAR' AND regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')"
                f" THEN TRY_CAST({text} AS DATE) END")
    if kind == "timestamp":
        return (f"CASE WHEN ok AND {typ} = 'VARCHAR' AND regexp_matches({text}, "
                f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')"
                f" THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMP)) END")
    return f"CASE WHEN ok AND {typ} = 'VARCHAR' THEN {text} END"


_JSON_KINDS = {"units_shipped": "bigint", "shipping_cost": "decimal", "promised_delivery": "date",
               "actual_delivery": "date", "ship_date": "date", "event_timestamp": "timestamp"}

READ_SHIPPING_JSON_SQL = f"""
SELECT {", ".join(f"{_json_value(c, _JSON_KINDS.get(c, 'string'))} AS {c}" for c in SHIPPING_COLUMNS)},
  source_file, line_no, NOT ok AS corrupt
FROM (SELECT source_file, line_no, j AS line, j IS NOT NULL AS ok FROM (
        SELECT source_file, line_no, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM (
          SELECT source_file, line_no, CASE WHEN json_valid(line) THEN line END AS v
          FROM landing_lines WHERE feed = 'shipping_events' AND NOT regexp_matches(line, '^\\s*$'))))
"""

_DECLARED_KEYS = "[" + ", ".join(f"'{c}'" for c in SHIPPING_COLUMNS) + "]"

MALFORMED_JSON_LINES_SQL = f"""
SELECT source_file, line_no, problems FROM (
  SELECT source_file, line_no,
    CASE WHEN NOT ok THEN ['not_json'] ELSE list_filter([
      CASE WHEN len(list_filter(json_keys(line), lambda k: NOT list_contains({_DECLARED_KEYS}, k))) > 0
           THEN 'unknown_key' END,
      CASE WHEN len(list_filter({_DECLARED_KEYS}, lambda c: NOT list_contains(json_keys(line), c))) > 0
           THEN 'missing_key' END,
      {", ".join(f"CASE WHEN json_type(line, '$.{c}') IS NOT NULL AND json_type(line, '$.{c}') <> 'NULL' AND "
                 f"({_json_value(c, _JSON_KINDS.get(c, 'string'))}) IS NULL THEN 'bad_value:{c}' END"
                 for c in SHIPPING_COLUMNS)}], lambda p: p IS NOT NULL) END AS problems
  FROM (SELECT source_file, line_no, j AS line, j IS NOT NULL AS ok FROM (
          SELECT source_file, line_no, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM (
            SELECT source_file, line_no, CASE WHEN json_valid(line) THEN line END AS v
            FROM landing_lines WHERE feed = 'shipping_events' AND NOT regexp_matches(line, '^\\s*$')))))
WHERE len(problems) > 0
"""

INGEST_SHIPPING_LANDING_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {", ".join(SHIPPING_COLUMNS)}, DATE '2026-11-01' AS _ingestion_date,
    TIMESTAMPTZ '2026-11-01 01:00:00+00' AS _ingested_at, 'shipping_events' AS _source_name,
    'run_20261101' AS _pipeline_run_id,
    row_number() OVER (PARTITION BY shipment_id, order_id
                       ORDER BY event_timestamp DESC NULLS LAST, {_desc(_SHIP_TIE)}) AS rn
  FROM ({READ_SHIPPING_JSON_SQL}))
WHERE rn = 1
"""

REORDER_PLAN_SQL = f"""
WITH current AS (
  SELECT * FROM ({SILVER_STOCK_SQL})
  WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND stock_snapshot_date < {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date DESC) = 1),
quotes AS (SELECT {_norm("supplier_id")} AS supplier, {_norm("sku_id")} AS sku, max(lead_days) AS lead_days
           FROM supplier_lead_times WHERE lead_days >= 0 GROUP BY ALL),
shipped AS (SELECT warehouse_id, sku_id, ship_date, sum(units_shipped) AS units FROM ({SILVER_SHIPPING_SQL})
            WHERE ship_date >= {AS_OF} - INTERVAL 90 DAY AND ship_date < {AS_OF} GROUP BY ALL),
weighted AS (SELECT *, units * power(0.7::DOUBLE, CAST({AS_OF} - ship_date AS INTEGER) - 1)
               * CASE WHEN ship_date = min(ship_date) OVER (PARTITION BY warehouse_id, sku_id) THEN 1 ELSE 0.3::DOUBLE END AS part
             FROM shipped),
demand AS (SELECT warehouse_id, sku_id, sum(part) AS daily FROM weighted GROUP BY ALL),
plan AS (SELECT c.*, q.lead_days, coalesce(d.daily, 0) AS forecast_daily_units, nullif(reorder_quantity, 0) AS configured_lot,
           CAST(ceil(round(coalesce(d.daily, 0) * q.lead_days, 2)) AS BIGINT) AS order_quantity
         FROM current c LEFT JOIN quotes q ON q.supplier = c.supplier_id AND q.sku = c.sku_id
         LEFT JOIN demand d ON d.warehouse_id = c.warehouse_id AND d.sku_id = c.sku_id)
SELECT warehouse_id, sku_id, supplier_id, lead_days, forecast_daily_units, order_quantity, configured_lot,
  order_quantity - configured_lot AS lot_gap,
  CASE WHEN order_quantity IS NOT NULL THEN greatest(order_quantity - units_available - units_on_order, 0) END AS net_requirement
FROM plan
"""

SCORECARD_SETTLING_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS known_on FROM range({AS_OF} - INTERVAL 90 DAY, {AS_OF}, INTERVAL 1 DAY) t(d)),
state AS (
  SELECT * FROM days JOIN shipping_feed ON landing_date <= known_on
  QUALIFY row_number() OVER (PARTITION BY known_on, {_norm("shipment_id")}
    ORDER BY event_timestamp DESC NULLS LAST, landing_date DESC, {_desc(_SHIP_TIE)}) = 1),
counts AS (
  SELECT known_on, ship_date, {_norm("carrier_id")} AS carrier_id, count(*) AS total,
    count(*) FILTER ({_STATUS} = 'DELIVERED' AND actual_delivery <= promised_delivery) AS met
  FROM state WHERE {_SERVICE} = 'NDD' AND promised_delivery IS NOT NULL
    AND ship_date BETWEEN {AS_OF} - INTERVAL 90 DAY AND {AS_OF} - INTERVAL 8 DAY GROUP BY ALL),
rates AS (SELECT *, {_pct("met", "total")} AS rate FROM counts)
SELECT r.ship_date, r.carrier_id, CAST(r.known_on - r.ship_date AS INTEGER) AS days_after, r.total AS ndd_total,
  r.met AS ndd_on_time_count, r.rate AS ndd_success_rate_pct, f.rate AS final_rate_pct, f.rate - r.rate AS still_to_move_pct
FROM rates r LEFT JOIN rates f ON f.known_on = {AS_OF} - INTERVAL 1 DAY AND f.ship_date = r.ship_date
  AND f.carrier_id IS NOT DISTINCT FROM r.carrier_id
WHERE r.known_on - r.ship_date BETWEEN 1 AND 7
"""

CARRIER_REALLOCATION_PLAN_SQL = f"""
WITH used AS (SELECT *, units_shipped AS u, shipping_cost AS c FROM ({SILVER_SHIPPING_SQL})
  WHERE ship_date IS NOT NULL AND carrier_id IS NOT NULL AND promised_delivery < {AS_OF} AND units_shipped > 0 AND shipping_cost > 0),
lanes AS (SELECT warehouse_id, region, service_level_normalized, count(*) AS n, count(*) FILTER (delivery_met_promise) AS met, sum(u) AS u, sum(c) AS c
  FROM used GROUP BY ALL),
carriers AS (SELECT warehouse_id, region, service_level_normalized, carrier_id, count(*) AS n, count(*) FILTER (delivery_met_promise) AS met,
  sum(u) AS u, sum(c) AS c FROM used GROUP BY ALL),
fit AS (SELECT k.*, l.n AS ln, l.met AS lmet, l.u AS lu, l.c AS lc, row_number() OVER (
    PARTITION BY k.warehouse_id, k.region, k.service_level_normalized ORDER BY round(k.c::DOUBLE / k.u, 12), k.carrier_id) AS place
  FROM carriers k JOIN lanes l ON k.warehouse_id IS NOT DISTINCT FROM l.warehouse_id AND k.region IS NOT DISTINCT FROM l.region
    AND k.service_level_normalized = l.service_level_normalized
  WHERE k.n >= 20 AND k.met * l.n >= l.met * k.n)
SELECT warehouse_id, region, service_level_normalized, carrier_id AS best_carrier_id, c::DOUBLE / u AS best_cost_per_unit,
  {_pct("met", "n")} AS best_on_time_pct, {_pct("lmet", "ln")} AS lane_on_time_pct, lu - u AS moved_units,
  (lc - c)::DOUBLE - (lu - u) * (c::DOUBLE / u) AS saving
FROM fit WHERE place = 1
"""

CUSTOMER_OUTREACH_LIST_SQL = f"""
WITH s AS ({SILVER_SHIPPING_SQL}),
lanes AS (SELECT carrier_id, region, {_pct("count(*) FILTER (delivery_met_promise)", "count(*)")} AS ndd_success_rate_pct FROM s
  WHERE service_level_normalized = 'NDD' AND ship_date IS NOT NULL AND promised_delivery BETWEEN DATE '2026-10-25' AND DATE '2026-10-31'
  GROUP BY ALL)
SELECT s.customer_id, s.region, s.carrier_id, any_value(ndd_success_rate_pct) AS ndd_success_rate_pct, count(*) AS shipments,
  sum(units_shipped) AS units, min(promised_delivery) AS first_promised,
  any_value((SELECT count(*) FROM s a WHERE a.customer_id = s.customer_id)) AS customer_shipments
FROM s JOIN lanes USING (carrier_id, region)
WHERE ndd_success_rate_pct < 85 AND customer_id IS NOT NULL AND promised_delivery >= {AS_OF}
  AND shipment_status_normalized NOT IN ('DELIVERED', 'EXCEPTION')
GROUP BY ALL
"""

SAME_DAY_CUTOFF_SCORECARD_SQL = f"""
WITH reports AS (SELECT {_norm("shipment_id")} AS shipment_id, promised_by, delivered_at, row_number() OVER (PARTITION BY {_norm("shipment_id")}
    ORDER BY landing_date DESC NULLS LAST, delivered_at DESC NULLS LAST, promised_by DESC NULLS LAST) AS place FROM delivery_times),
due AS (SELECT carrier_id, service_level_normalized, strftime(promised_by, '%H:%M') AS cutoff_time, promised_by AS p, delivered_at AS d
  FROM ({SILVER_SHIPPING_SQL}) JOIN reports USING (shipment_id) WHERE place = 1 AND CAST(promised_by AS DATE) < {AS_OF})
SELECT carrier_id, service_level_normalized, cutoff_time, count(*) AS due, count(*) FILTER (d <= p) AS met_cutoff,
  count(*) FILTER (d > p AND CAST(d AS DATE) = CAST(p AS DATE)) AS same_day_late, count(*) FILTER (CAST(d AS DATE) > CAST(p AS DATE)) AS later_day,
  count(*) FILTER (d IS NULL) AS not_delivered, {_pct("count(*) FILTER (d <= p)", "count(*)")} AS cutoff_rate_pct,
  avg((epoch_us(d) - epoch_us(p)) / 60e6) FILTER (d > p AND CAST(d AS DATE) = CAST(p AS DATE)) AS avg_minutes_late
FROM due GROUP BY ALL
"""

STOCK_SHRINKAGE_SQL = f"""
WITH counted AS (SELECT * FROM ({_silver_stock(RAW_STOCK_SQL, "units_on_order")})
  WHERE NOT dq_flag_null_units_on_hand AND units_on_order IS NOT NULL AND warehouse_id IS NOT NULL AND sku_id IS NOT NULL
    AND stock_snapshot_date IS NOT NULL),
steps AS (SELECT *, units_on_order - lag(units_on_order) OVER w AS ordered, row_number() OVER w AS place,
    count(*) OVER (PARTITION BY warehouse_id, sku_id) AS places
  FROM counted WINDOW w AS (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date)),
received AS (SELECT warehouse_id, sku_id, -sum(CASE WHEN ordered < 0 THEN ordered ELSE 0 END) AS units FROM steps GROUP BY ALL),
audit AS (SELECT a.warehouse_id, a.sku_id, a.stock_snapshot_date AS first_date, z.stock_snapshot_date AS last_date, a.units_on_hand AS opening_units,
    r.units AS received_units, coalesce((SELECT sum(units_shipped) FROM ({SILVER_SHIPPING_SQL}) s WHERE s.warehouse_id = a.warehouse_id
      AND s.sku_id = a.sku_id AND s.ship_date > a.stock_snapshot_date AND s.ship_date <= z.stock_snapshot_date), 0) AS shipped_units,
    z.units_on_hand AS closing_units, z.unit_cost
  FROM steps a JOIN steps z USING (warehouse_id, sku_id) JOIN received r USING (warehouse_id, sku_id)
  WHERE a.place = 1 AND z.place = z.places AND z.places > 1)
SELECT * EXCLUDE (unit_cost), closing_units - opening_units - received_units + shipped_units AS unexplained_units,
  (closing_units - opening_units - received_units + shipped_units) * unit_cost AS unexplained_value
FROM audit
"""

REORDER_POINT_REVIEW_SQL = f"""
WITH stock AS (SELECT * FROM ({SILVER_STOCK_SQL}) WHERE warehouse_id IS NOT NULL AND sku_id IS NOT NULL AND stock_snapshot_date < {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY stock_snapshot_date DESC) = 1),
quotes AS (SELECT {_norm("supplier_id")} AS supplier_id, {_norm("sku_id")} AS sku_id, max(lead_days) AS lead_days
  FROM supplier_lead_times WHERE lead_days >= 0 GROUP BY ALL),
positions AS (SELECT warehouse_id, sku_id, lead_days, reorder_point, unit_cost FROM stock LEFT JOIN quotes USING (supplier_id, sku_id)),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-08-03', DATE '2026-10-31', INTERVAL 1 DAY)) AS DATE) AS day),
demand AS (SELECT warehouse_id, sku_id, ship_date, sum(units_shipped) AS units FROM ({SILVER_SHIPPING_SQL}) GROUP BY ALL),
windows AS (SELECT p.warehouse_id, p.sku_id, day, coalesce(sum(units), 0) AS units
  FROM positions p JOIN days ON day <= greatest(DATE '2026-10-31' - CAST(lead_days AS INTEGER) + 1, DATE '2026-08-03') AND lead_days > 0
  LEFT JOIN demand d ON d.warehouse_id = p.warehouse_id AND d.sku_id = p.sku_id AND ship_date BETWEEN day AND least(day + CAST(lead_days AS INTEGER) - 1, DATE '2026-10-31')
  GROUP BY ALL),
peaks AS (SELECT p.*, CASE WHEN lead_days IS NOT NULL THEN coalesce(max(units), 0) END AS peak_demand,
    CASE WHEN lead_days IS NOT NULL THEN count(*) FILTER (units > reorder_point) END AS windows_short
  FROM positions p LEFT JOIN windows USING (warehouse_id, sku_id)
  GROUP BY p.warehouse_id, p.sku_id, lead_days, reorder_point, unit_cost)
SELECT warehouse_id, sku_id, lead_days, reorder_point, peak_demand, windows_short, reorder_point - peak_demand AS point_gap,
  CASE WHEN lead_days IS NOT NULL THEN unit_cost * CASE WHEN peak_demand > reorder_point THEN peak_demand - reorder_point ELSE 0 END END AS extra_stock_value
FROM peaks
"""

EXPECTED_SQL = {
    "carrier_reallocation_plan": CARRIER_REALLOCATION_PLAN_SQL,
    "customer_outreach_list": CUSTOMER_OUTREACH_LIST_SQL,
    "same_day_cutoff_scorecard": SAME_DAY_CUTOFF_SCORECARD_SQL,
    "stock_shrinkage": STOCK_SHRINKAGE_SQL,
    "reorder_point_review": REORDER_POINT_REVIEW_SQL,
    "reorder_plan": REORDER_PLAN_SQL,
    "scorecard_settling": SCORECARD_SETTLING_SQL,
    "replay_stock_history": RAW_STOCK_SQL,
    "replay_shipping_history": RAW_SHIPPING_SQL,
    "bronze_stock": BRONZE_STOCK_SQL,
    "bronze_shipping": BRONZE_SHIPPING_SQL,
    "silver_stock": SILVER_STOCK_SQL,
    "silver_shipping": SILVER_SHIPPING_SQL,
    "low_stock_alerts": LOW_STOCK_ALERTS_SQL,
    "ndd_success_rates": NDD_SUCCESS_RATES_SQL,
    "working_capital_daily": WORKING_CAPITAL_DAILY_SQL,
    "revenue_at_risk_exposure": REVENUE_AT_RISK_EXPOSURE_SQL,
    "daily_alert_summary": DAILY_ALERT_SUMMARY_SQL,
    "supplier_low_stock_scorecard": SUPPLIER_LOW_STOCK_SCORECARD_SQL,
    "top_alerts_per_warehouse": TOP_ALERTS_PER_WAREHOUSE_SQL,
    "unscorable_shipments": UNSCORABLE_SHIPMENTS_SQL,
    "carrier_transit_time": CARRIER_TRANSIT_TIME_SQL,
    "carrier_period_review": CARRIER_PERIOD_REVIEW_SQL,
    "vocabulary_mapping_report": VOCABULARY_MAPPING_REPORT_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "quarantine_invalid_stock_rows": QUARANTINE_INVALID_STOCK_ROWS_SQL,
    "quarantine_invalid_shipping_rows": QUARANTINE_INVALID_SHIPPING_ROWS_SQL,
    "batch_count_history": BATCH_COUNT_HISTORY_SQL,
    "csv_header_drift_check": CSV_HEADER_DRIFT_CHECK_SQL,
    "regional_delivery_performance": REGIONAL_DELIVERY_PERFORMANCE_SQL,
    "customer_delivery_experience": CUSTOMER_DELIVERY_EXPERIENCE_SQL,
    "carrier_cost_report": CARRIER_COST_REPORT_SQL,
    "service_level_mix": SERVICE_LEVEL_MIX_SQL,
    "stale_shipments": STALE_SHIPMENTS_SQL,
    "carrier_sla_breaches": CARRIER_SLA_BREACHES_SQL,
    "warehouse_stock_health": WAREHOUSE_STOCK_HEALTH_SQL,
    "days_of_cover": DAYS_OF_COVER_SQL,
    "stock_position_as_of": STOCK_POSITION_AS_OF_SQL,
    "shipment_state_as_of": SHIPMENT_STATE_AS_OF_SQL,
    "order_delivery_status": ORDER_DELIVERY_STATUS_SQL,
    "shipment_status_timeline": SHIPMENT_STATUS_TIMELINE_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "ndd_monitor": NDD_MONITOR_SQL,
    "key_variant_report": KEY_VARIANT_REPORT_SQL,
    "duplicate_line_report": DUPLICATE_LINE_REPORT_SQL,
    "null_rate_history": NULL_RATE_HISTORY_SQL,
    "declared_data_tests": DECLARED_DATA_TESTS_SQL,
    "alert_transitions": ALERT_TRANSITIONS_SQL,
    "sku_shipping_velocity": SKU_SHIPPING_VELOCITY_SQL,
    "worst_ndd_lanes": WORST_NDD_LANES_SQL,
    "exception_report": EXCEPTION_REPORT_SQL,
    "multi_order_shipments": MULTI_ORDER_SHIPMENTS_SQL,
    "stockout_streaks": STOCKOUT_STREAKS_SQL,
    "sku_attribute_history": SKU_ATTRIBUTE_HISTORY_SQL,
    "resolve_landing_files": RESOLVE_LANDING_FILES_SQL,
    "compact_table": RAW_STOCK_SQL,
    "read_shipping_json": READ_SHIPPING_JSON_SQL,
    "malformed_json_lines": MALFORMED_JSON_LINES_SQL,
    "ingest_shipping_landing": INGEST_SHIPPING_LANDING_SQL,
    "incremental_stock_refresh": INCREMENTAL_STOCK_REFRESH_SQL,
    "incremental_delivery_refresh": INCREMENTAL_DELIVERY_REFRESH_SQL,
}
