"""Hand-checked inputs: a clean two-row sample with CRLF endings and a file of edge cases.

Both files are made up for the tests; the edge-case file is malformed on purpose.
"""

import math

from ordermill.plans.load import FeedLoad
from feedutil import feed_from_files

SAMPLE = (
    "order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level\r\n"
    "700-0000001-0000001,2023-11-30,packed,garden tools,4,12.25,SPRING,True,Expedited\r\n"
    "700-0000002-0000002,2023-12-09,delivered,lamps,3,8.5,,False,Standard"
)

EDGE = '''order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level
A1,2024-01-05,completed,books,2,10.5,,False,Standard
 A2 ,04-30-22,SHIPPED - in transit, t-shirt ,1,2.675,"P1,P2",TRUE,EXPEDITED
A3,03/04/2024,Cancelled,men's wear,3,5
A4,12-31-99,Pending,BOOKS,1,0.004, ,1,Express,extra
A5,12/31/2024,Pending,books,1,7,,yes,
A6,2023-02-29,Pending,books,2,1e1,"say ""hi""",true,
A7,2024-01-01,Pending,books,1
A8,2024-01-01,Pending,books,2.0,5
A9,2024-01-01,Pending,books,1,1d

order_id,order_date,status,category,qty,amount,promotion_ids,is_b2b,ship_service_level
B1,2024-01-01,Cancelled,books,0,0
B2,2024-01-01,Pending,books,1,-5
D1,2024-01-10,Pending,books,1,10
D1,2023-12-01,Shipped,toys,2,10
D1,2024-02-01,Cancelled,toys,0,0
,2024-1-2,Pending,,1,1
,2024-1-2,Pending,,1_0,2
N1,2024-03-01,Pending,odd,1,nan
01,2024-01-20,Pending,books,1,1
1,2024-01-21,Pending,books,1,2'''


def _load(spark, *files):
    lines, f = feed_from_files(spark, list(files))
    return FeedLoad(lines, f)


def test_sample_outputs(spark):
    fl = _load(spark, SAMPLE)
    detail = {r.order_id: r for r in fl.staging.collect()}
    tools, lamps = detail.pop("700-0000001-0000001"), detail.pop("700-0000002-0000002")
    assert not detail
    assert tools.revenue == 49.0 and tools.is_express and tools.is_b2b and tools.has_promotion
    assert lamps.revenue == 25.5 and not lamps.is_express and lamps.ship_service_level == "Standard"
    assert (tools.order_year, tools.order_month) == (2023, 11)
    summary = sorted((r.category, r.order_year, r.order_month, r.total_orders, r.total_units, r.total_revenue)
                     for r in fl.summary.collect())
    assert summary == [("Garden Tools", 2023, 11, 1, 4, 49.0), ("Lamps", 2023, 12, 1, 3, 25.5)]


def test_edge_cases(spark):
    fl = _load(spark, EDGE)
    rows = {r.order_id: r for r in fl.staging.collect()}
    expected = {
        "A1": ("Completed", "Books", 2, 21.0, False, False, False, 2024, 1),
        "A2": ("Shipped - In Transit", "T-Shirt", 1, 2.67, True, True, True, 2022, 4),
        "A3": ("Cancelled", "Men'S Wear", 3, 15.0, False, False, False, 2024, 4),
        "A4": ("Pending", "Books", 1, 0.0, False, False, False, 1999, 12),
        "A5": ("Pending", "Books", 1, 7.0, False, False, False, None, None),
        "A6": ("Pending", "Books", 2, 20.0, True, True, False, None, None),
        "D1": ("Shipped", "Toys", 2, 20.0, False, False, False, 2023, 12),
        "": ("Pending", "", 10, 20.0, False, False, False, 2024, 1),
        "N1": ("Pending", "Odd", 1, float("nan"), False, False, False, 2024, 3),
        "01": ("Pending", "Books", 1, 1.0, False, False, False, 2024, 1),
        "1": ("Pending", "Books", 1, 2.0, False, False, False, 2024, 1),
    }
    assert set(rows) == set(expected)
    for k, e in expected.items():
        r = rows[k]
        got = (r.status, r.category, r.qty, r.revenue, r.has_promotion, r.is_b2b, r.is_express,
               r.order_year, r.order_month)
        assert got[:3] == e[:3] and got[4:] == e[4:], k
        assert (math.isnan(got[3]) and math.isnan(e[3])) or got[3] == e[3], k
    assert rows["A6"].promotion_ids == 'say "hi"'
    rejects = sorted(r.line_no for r in fl.rejects.collect())
    assert rejects == [8, 9, 10, 11, 12]
    summary = {(r.category, r.order_year, r.order_month): (r.total_orders, r.total_units, r.total_revenue)
               for r in fl.summary.collect()}
    assert summary[("Books", 2024, 1)] == (3, 4, 24.0)
    assert summary[("Books", None, None)] == (2, 3, 27.0)
    assert summary[("T-Shirt", 2022, 4)] == (1, 1, 2.67)
    assert math.isnan(summary[("Odd", 2024, 3)][2])
    stages = {s: sum(r[s] for r in fl.stage_counts.collect()) for s in ("rejected", "filtered", "superseded", "kept")}
    assert stages == {"rejected": 5, "filtered": 3, "superseded": 2, "kept": 11}


def test_header_only_and_empty_files(spark):
    fl = _load(spark, "order_id,order_date", "")
    assert fl.staging.count() == 0 and fl.summary.count() == 0 and fl.rejects.count() == 0
