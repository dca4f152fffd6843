from collections import deque

import pytest

from fieldbook.plans import grids as g
from fieldbook.plans import grids_sql as q
from tests.compare import assert_same, duck


def _brute_force(cells):
    """Breadth-first search per grid, the obvious single-machine answer."""
    water = {(gid, r, c): w for gid, r, c, w in cells if w > 0}
    seen, out = set(), []
    for start in sorted(water):
        if start in seen:
            continue
        seen.add(start)
        queue, members = deque([start]), []
        while queue:
            gid, r, c = queue.popleft()
            members.append((gid, r, c))
            for dr, dc in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                nb = (gid, r + dr, c + dc)
                if nb in water and nb not in seen:
                    seen.add(nb)
                    queue.append(nb)
        first = min(members)
        out.append((first[0], first[1], first[2], len(members), sum(water[m] for m in members)))
    return sorted(out)


def test_example_grid(spark):
    rows = [(1, 0, 0, 1), (1, 0, 1, 3), (1, 0, 2, 0), (1, 1, 0, 0), (1, 1, 1, 0), (1, 1, 2, 5), (1, 2, 0, 0), (1, 2, 1, 1), (1, 2, 2, 0)]
    df = spark.createDataFrame(rows, "grid_id bigint, r int, c int, weight bigint")
    got = sorted(tuple(r) for r in g.grid_regions(df).collect())
    assert got == _brute_force(rows)
    assert g.grid_capacity(df).first()["max_total"] == 5


def test_long_snake_and_all_land(spark):
    n = 30
    rows = []
    for r in range(n):
        for c in range(n):
            water = r % 2 == 0 or (r % 4 == 1 and c == n - 1) or (r % 4 == 3 and c == 0)
            rows.append((7, r, c, 2 if water else 0))
    rows += [(8, r, c, 0) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "grid_id bigint, r int, c int, weight bigint")
    got = sorted(tuple(r) for r in g.grid_regions(df).collect())
    assert got == _brute_force(rows)
    assert len(got) == 1
    cap = {r["grid_id"]: r["max_total"] for r in g.grid_capacity(df).collect()}
    assert cap == {7: got[0][4], 8: 0}


@pytest.mark.parametrize("root_name", ["sf001", "odd_root"])
def test_regions_match_sql_and_search(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = g.grid_regions_job(spark, root)
    assert_same(got, duck(q.GRID_REGIONS_SQL, root), ["grid_id", "first_r", "first_c"])
    cells = [tuple(r) for r in g.read_table(spark, root, "grid_cells").collect()]
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(cells)
    assert_same(g.grid_capacity_job(spark, root), duck(q.GRID_CAPACITY_SQL, root), ["grid_id"])
