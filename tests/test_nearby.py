"""Places that lie close together, against comparing all pairs."""

import math
import random

from tierlake.operators.nearby import nearby_pairs


def km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x[1:3]] for x in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_pairs_equal_all_comparisons(spark):
    """A crowded centre, the date line and a pole; places share one group, several or none."""
    rng = random.Random(5)
    centres = [(48.1, 11.6)] * 3 + [(0.0, 180.0), (0.0, -180.0), (90.0, 20.0)]
    rows = []
    for i in range(240):
        lat, lon = rng.choice(centres)
        lat = min(90.0, lat + rng.uniform(-.05, .05))
        lon = max(-180.0, min(180.0, lon + rng.uniform(-.05, .05))) if lat < 80 else rng.uniform(-180, 180)
        rows.append((i, lat, lon, rng.sample("abc", rng.randrange(4)) or None))
    places = spark.createDataFrame(rows, "id long, latitude double, longitude double, kinds array<string>")
    found = [(r[0], r[1]) for r in nearby_pairs(places, "kinds", 5.0, block=7).select("place.id", "other.id").collect()]
    wanted = {(a[0], b[0]) for a in rows for b in rows if a[0] != b[0] and set(a[3] or ()) & set(b[3] or ()) and km(a, b) <= 5}
    assert len(found) == len(set(found)) and set(found) == wanted and len(wanted) > 1000
    assert any(rows[a][2] * rows[b][2] < -30000 for a, b in wanted)
    assert nearby_pairs(places.limit(0), "kinds", 5.0).count() == 0
