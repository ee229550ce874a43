"""Hotspots of a hand-made city: two busy spots among quiet cells."""

from geomarts.operators.clusters import hotspot_clusters


def test_busy_neighbours_form_one_hotspot_at_any_volume(spark):
    # Cells (y, x) and messages: three busy ones touch, one is apart, the rest are quiet.
    cells = {(0, 0): 30, (0, 1): 30, (1, 2): 30, (9, 9): 40, **{(20, 2 * i): 1 for i in range(20)}}
    rows = [("A", (y + 0.5) / 200, (x + 0.5) / 200, i) for (y, x), n in cells.items() for i in range(n)]
    msgs = spark.createDataFrame(rows, "city string, event_lat double, event_lon double, user_id long")
    once = hotspot_clusters(msgs, ["city"]).orderBy("hotspot").collect()
    assert [(r.hotspot, r.cells, r.messages, r.senders) for r in once] == [(1, 3, 90, 30), (2, 1, 40, 40)]
    assert abs(once[0].share - 90 / 150) < 1e-9 and once[1].radius_km < 0.01
    tenfold = hotspot_clusters(msgs.crossJoin(spark.range(10)), ["city"]).orderBy("hotspot").collect()
    assert [(r.cells, r.messages, r.senders) for r in tenfold] == [(3, 900, 30), (1, 400, 40)]
