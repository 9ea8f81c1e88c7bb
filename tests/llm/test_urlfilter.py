import pytest

from facetflow.llm import urlfilter
from facetflow.llm.shipping import ship_package

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "*/cart/": "block", "shop.*/": "block"}


@pytest.mark.parametrize(
    "url, parts",
    [("http://WWW.A.com:80/x?y#z", ("www.a.com:80", "/x")), ("https://a.com#t", ("a.com", "")), ("a.com/x", ("", "")), (None, ("", "")), ("x://y://z", ("y:", "//z"))],
)
def test_address_parts(url, parts):
    assert urlfilter.split_address(url) == parts


def test_index_uses_the_rarest_whole_token():
    assert urlfilter.literal_tokens("example.com/en/arti") == ["example", "com", "en"]
    assert urlfilter.literal_tokens("*/a*b/") == []
    index = urlfilter.RuleIndex({"example.com/en/": "block"}, {"example": 5, "com": 9, "en": 2})
    assert list(index.by_token) == ["en"]


def test_longest_fitting_rule_decides(spark):
    ship_package(spark)
    urls = {
        "http://a.com/x": ("com/", "allow"),
        "http://a.com": (None, "allow"),
        "http://m.example.com/en/1": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://a.org/cart/2": ("*/cart/", "block"),
        "http://shop.a.org/": ("shop.*/", "block"),
        "http://a.org/login": (None, "block"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "h", "p") for k, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urlfilter.judge_urls(pages, RULES).collect()}
    assert found == dict(enumerate(urls.values()))
    assert urlfilter.judge_urls(pages.where("false"), RULES).count() == 0
    assert urlfilter.judge_urls(pages, {}, {}).where("verdict = 'allow'").count() == len(urls)
