"""One-hot features of labelled purchases, and their reuse for later rows."""
from cartwise.plans import jobs

# Made-up labelled purchases.
ROWS = [(1, 101, "TV", "HD", 1), (2, 101, "TV", "HD", 0), (2, 102, "TV", "HD", 1), (3, 104, "ACC", "USB", 0),
        (3, 105, "PHONE", "4G", 1)]


def test_buy_probability_ranks_buyers_first(spark, data_root):
    scored = jobs.buy_propensity_model(spark, f"{data_root}/sf0.01").toPandas()
    ranks = scored["probability"].rank()
    bought = scored["buy"] == 1
    n, m = bought.sum(), (~bought).sum()
    assert (ranks[bought].sum() - n * (n + 1) / 2) / (n * m) >= 0.75
