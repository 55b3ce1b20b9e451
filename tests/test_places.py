"""Places, circumstances and spellings over the cleaned accidents."""

from collections import Counter, defaultdict

import pytest

from oracle import assert_same
from roadstar.operators import circumstances, places, spellings
from roadstar.plans import audit_sql
from roadstar.plans.silver import silver_warehouse


@pytest.fixture(scope="module")
def silver(spark, odd_dir):
    return silver_warehouse(spark, odd_dir, "places-tests").read("silver")


def test_every_accident_takes_the_nearest_place(silver, odd_dir):
    assert_same(places.locate_accidents(silver), audit_sql.LOCATE_ACCIDENTS_SQL, odd_dir)


def test_circumstances_match_a_full_cube(silver, odd_dir):
    assert_same(circumstances.fatal_circumstances(silver), audit_sql.FATAL_CIRCUMSTANCES_SQL, odd_dir)


def test_tables_without_accidents(silver):
    none = silver.limit(0)
    for job in (places.locate_accidents, circumstances.fatal_circumstances, spellings.unify_spellings):
        assert job(none).count() == 0


def test_spellings_match_plain_python(spark):
    # Made-up places: case, accents (also as separate marks) and blanks vary.
    made = [("PR", "São José"), ("PR", "SAO  JOSE"), ("PR", "SAO  JOSE"), ("PR", "São José"), ("SC", "Sao Jose"), (None, "são josé"), (None, "SÃO JOSÉ"), ("PR", None)]
    rows = [(uf, place, "Chuva" if i % 2 else "chuva", None) for i, (uf, place) in enumerate(made)]
    found = spellings.unify_spellings(spark.createDataFrame(rows, "uf string, municipio string, causa_acidente string, tipo_acidente string")).collect()
    counts = Counter(("municipio", uf, m) for uf, m, _, _ in rows if m) + Counter(("causa_acidente", None, c) for _, _, c, _ in rows)
    things = defaultdict(list)
    for (column, uf, text), n in counts.items():
        things[column, uf, "rain" if column == "causa_acidente" else "place"].append((-n, text))
    expected = {(column, uf, text, -n, min(same)[1], -sum(x for x, _ in same)) for (column, uf, _), same in things.items() for n, text in same}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
