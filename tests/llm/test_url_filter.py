"""URL rules and the URL classifier on made-up addresses."""

from pyspark.sql import functions as F

from requestflow.llm.url_filter import Rule, judge_urls, train_url_model

RULES = [Rule("allow", "com"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/")]


def labelled(spark):
    good = ["garden", "library", "museum", "weather", "history", "physics", "railways", "bakery", "orchestra", "harbour"]
    bad = ["casino-win", "casino-club", "royal-casino", "casino24", "my-casino", "casinos"]
    rows = [(f"https://{n}.{e}/{p}", int(n in bad)) for n in good + bad for e in ("net", "org") for p in ("", "en/1")]
    return spark.createDataFrame(rows, "url string, unwanted int")


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    urls = {
        "https://WWW.Shop.com/en/1?x=/de/#top": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", "block"),
        "http://m.shop.com/de/": ("m.shop.com", "/de/", "com/", "allow"),
        "http://notshop.com/en/": ("notshop.com", "/en/", "com/", "allow"),
        "http://shop.com?a=://b/c": ("shop.com", "", None, "allow"),
        "https://grand-casino.org/fr/2": ("grand-casino.org", "/fr/2", None, "block"),
        "https://gardening.org/fr/2": ("gardening.org", "/fr/2", None, "allow"),
        "shop.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("verdict", F.lit(1))
    rows = judge_urls(pages.union(pages.limit(1)), RULES, train_url_model(labelled(spark))).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.url], r


def test_unseen_hosts_are_told_apart(spark):
    model = train_url_model(labelled(spark).filter("url not like '%royal%' and url not like '%harbour%'"))
    unseen = labelled(spark).filter("url like '%royal%' or url like '%harbour%'")
    judged = judge_urls(unseen, [], model)
    assert judged.filter((F.col("verdict") == "block") != (F.col("unwanted") == 1)).count() == 0


def test_tables_without_labels_or_pages(spark):
    none = spark.createDataFrame([("http://a.org/", None)], "url string, unwanted int")
    model = train_url_model(none)
    assert model.bias == 0 and judge_urls(none.limit(0), RULES, model).count() == 0
    clean = train_url_model(labelled(spark).filter("unwanted = 0"))
    assert judge_urls(none, [], clean).first().verdict == "allow"
