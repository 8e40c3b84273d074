"""The hand-computed golden case: ties, repeats, missing values and a corrupt line,
read from JSON Lines files through the declared schemas.  All rows are made up for
the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlens.plans.report import REPORT_FOLDERS, ReportConfig, build_reports, run_report_job

ORDER_LINES = [
    '{"eventType":"CREATED","storedAt":"2026-04-24 10:16:00","orderId":1,"userId":10,"total":600.00,"itemCount":2,"createdAt":[2026,4,24,10,15,30,123456789]}',
    '{"eventType":"CREATED","storedAt":"2026-04-24 11:01:00","orderId":2,"userId":20,"total":600.00,"itemCount":8,"createdAt":[2026,4,24,11,0,5]}',
    '{"eventType":"CREATED","storedAt":"2026-04-24 12:01:00","orderId":3,"userId":10,"total":20.01,"itemCount":1,"createdAt":[2026,4,24,12,0]}',
    '{"eventType":"CREATED","storedAt":"2026-04-24 12:01:00","orderId":3,"userId":10,"total":20.01,"itemCount":1,"createdAt":[2026,4,24,12,0]}',
    '{"eventType":"UPDATED","orderId":4,"userId":30}',
    "not json",
]
ALERT_LINES = [
    '{"eventType":"ALERT","storedAt":"2026-04-24 10:21:00","orderId":1,"userId":10,"total":600.00,"razones":["Monto alto (> $500.00)","Patrón sospechoso"],"detectedAt":[2026,4,24,10,20,1,0]}',
    '{"eventType":"ALERT","orderId":1,"userId":10,"total":600.00,"razones":["Patrón sospechoso","Patrón sospechoso",null]}',
    '{"eventType":"ALERT","orderId":2,"userId":20,"total":600.00,"razones":["Monto alto (> $500.00)","Cantidad inusual de ítems"]}',
    '{"eventType":"ALERT","orderId":99,"userId":40,"total":1.00,"razones":[]}',
    '{"eventType":"ALERT","orderId":null,"userId":null,"razones":null}',
]


def _write(root: str, lines: list[str]) -> str:
    folder = os.path.join(root, "year=2026", "month=04", "day=24")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-00001.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return root


@pytest.fixture()
def histories(scratch):
    orders = _write(os.path.join(scratch, "orders"), ORDER_LINES)
    alerts = _write(os.path.join(scratch, "alerts"), ALERT_LINES)
    return orders, alerts


def test_golden_reports(spark, histories, scratch):
    orders, alerts = histories
    out = os.path.join(scratch, "out")
    config = ReportConfig.resolve([f"--ordersPath={orders}", f"--alertsPath={alerts}", f"--outputPath={out}", "--topN=3"], {})
    summary = run_report_job(spark, config, show=False)
    assert [tuple(r) for r in summary.collect()] == [(6, 5, 66.67, 310.01, 3.0)]

    from orderlens.sources.history import read_stored_alerts, read_stored_orders

    reports = build_reports(read_stored_orders(spark, orders), read_stored_alerts(spark, alerts), 3)
    assert [tuple(r) for r in reports.top_users.collect()] == [(10, 2), (None, 1), (20, 1)]
    assert [tuple(r) for r in reports.highest_totals.collect()] == [
        (1, 10, Decimal("600.00"), dt.datetime(2026, 4, 24, 10, 15, 30, 123457)),
        (2, 20, Decimal("600.00"), dt.datetime(2026, 4, 24, 11, 0, 5)),
        (3, 10, Decimal("20.01"), None),
    ]
    assert [tuple(r) for r in reports.reason_frequency.collect()] == [
        ("Patrón sospechoso", 3),
        ("Monto alto (> $500.00)", 2),
        ("Cantidad inusual de ítems", 1),
    ]
    assert sorted(os.listdir(out)) == sorted(REPORT_FOLDERS)
    for folder in REPORT_FOLDERS:
        parts = [f for f in os.listdir(os.path.join(out, folder)) if f.startswith("part-")]
        assert len(parts) == 1
    with open(_part(out, "top-users-by-alerts"), encoding="utf-8") as f:
        assert f.read().splitlines() == ["userId,alertCount", "10,2", ",1", "20,1"]
    with open(_part(out, "batch-report-json"), encoding="utf-8") as f:
        assert f.read().strip() == (
            '{"totalOrders":6,"totalAlerts":5,"percentageOrdersWithAlerts":66.67,'
            '"averageOrderTotal":310.01,"averageItemCount":3.0}'
        )

    # A rerun replaces every folder.
    run_report_job(spark, config, show=False)
    for folder in REPORT_FOLDERS:
        assert len([f for f in os.listdir(os.path.join(out, folder)) if f.startswith("part-")]) == 1


def _part(out: str, folder: str) -> str:
    path = os.path.join(out, folder)
    return os.path.join(path, next(f for f in os.listdir(path) if f.startswith("part-")))


def test_empty_inputs(spark, scratch):
    orders = os.path.join(scratch, "orders")
    alerts = os.path.join(scratch, "alerts")
    os.makedirs(orders)
    os.makedirs(alerts)
    out = os.path.join(scratch, "out")
    summary = run_report_job(spark, ReportConfig(orders, alerts, out, 10), show=False)
    assert [tuple(r) for r in summary.collect()] == [(0, 0, 0.0, 0.0, 0.0)]
    for folder, header in [
        ("top-users-by-alerts", "userId,alertCount"),
        ("highest-order-totals", "orderId,userId,total,createdAt"),
        ("alert-reason-frequency", "razon,count"),
    ]:
        with open(_part(out, folder), encoding="utf-8") as f:
            assert f.read().splitlines() == [header]


def test_config_resolution():
    env = {"ORDERLENS_ORDERS_PATH": "env-orders", "ORDERLENS_TOP_N": "abc"}
    config = ReportConfig.resolve(["--alertsPath=a", "--topN=-3", "ignored"], env)
    assert config.orders_path == "env-orders"
    assert config.alerts_path == "a"
    assert config.output_path == "output"
    assert config.top_n == 10
    assert ReportConfig.resolve(["--topN=3"], {}).top_n == 3
    assert ReportConfig.resolve([], {"ORDERLENS_TOP_N": "0"}).top_n == 10


def test_console_output(spark, histories, capsys):
    from orderlens.plans.report import show_reports
    from orderlens.sources.history import read_stored_alerts, read_stored_orders

    orders, alerts = histories
    show_reports(build_reports(read_stored_orders(spark, orders), read_stored_alerts(spark, alerts), 3))
    printed = capsys.readouterr().out
    titles = ["==== Summary ====", "==== Top users by alerts ====", "==== Highest order totals ====",
              "==== Alert reason frequency ===="]
    assert [printed.index(t) for t in titles] == sorted(printed.index(t) for t in titles)
    assert "|Cantidad inusual de ítems|1    |" in printed
    assert "2026-04-24 10:15:30.123457" in printed
