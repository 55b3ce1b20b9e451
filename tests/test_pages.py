"""Pages of accident details: bad arguments and the order of the work."""

import pytest

from roadstar.plans import star


@pytest.mark.parametrize("arguments", [{"limit": 0}, {"limit": 501}, {"after": -1}, {"after": None}, {"uf": "paraná"}])
def test_bad_keyset_pages_raise_before_any_work(arguments):
    with pytest.raises(ValueError):
        star.page_keyset(None, "no such folder", **arguments)


@pytest.mark.parametrize("arguments", [{"limit": True}, {"offset": -1}, {"uf": "p"}])
def test_bad_offset_pages_raise_before_any_work(arguments):
    with pytest.raises(ValueError):
        star.page_offset(None, "no such folder", **arguments)


def test_page_is_cut_before_the_joins(spark, small_dir):
    page = star.page_offset(spark, small_dir, offset=3, limit=5)
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Limit") > plan.rindex("Join")  # a plan lists what runs first last
    assert page.count() == 5


def test_a_page_moves_keys_only(spark, small_dir, monkeypatch):
    wh = star.star_warehouse(spark, small_dir)
    monkeypatch.setattr(star, "star_warehouse", lambda *_: wh)
    expected = [r["sk_acidente"] for r in star.details(wh).where("uf = 'PR' and sk_acidente > 5").orderBy("sk_acidente").limit(4).collect()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if places were many
    try:
        page = star.page_keyset(spark, small_dir, after=5, limit=4)
        moved = [line for line in page._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning(sk_localizacao" in line]
        assert len(moved) == 2  # keys of facts and of the state's places
        assert [r["sk_acidente"] for r in page.orderBy("sk_acidente").collect()] == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
