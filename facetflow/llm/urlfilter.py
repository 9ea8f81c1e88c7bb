"""Judge web addresses by pattern rules.

A rule names a host, which stands for its subdomains too, and the start of a
path; ``*`` stands for any characters, and alone for any host.  Rules are
indexed by their rarest literal token.  The tokens of an address fetch the
rules that could fit, and only those run their regular expressions; the
longest rule that fits decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Pages that hold forms, lists or personal views instead of text.
PAGE_RULES = {
    "*/login": BLOCK,
    "*/signup": BLOCK,
    "*/register/": BLOCK,
    "*/account/": BLOCK,
    "*/cart/": BLOCK,
    "*/checkout/": BLOCK,
    "*/search/": BLOCK,
    "*/wp-admin/": BLOCK,
    "*/cgi-bin/": BLOCK,
    "*/*/feed/": BLOCK,
    "*/*/tag/": BLOCK,
    "ads.*/": BLOCK,
}
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    return (found[1].encode().lower().decode(), found[2]) if found else ("", "")


def literal_tokens(rule: str) -> list[str]:
    """Tokens that every address fitting ``rule`` has between other characters."""
    whole = lambda m: (m.start() == 0 or rule[m.start() - 1] != "*") and m.end() < len(rule) and rule[m.end()] != "*"
    return [m[0] for m in _TOKEN.finditer(rule) if whole(m)]


def _expression(rule: str) -> re.Pattern[str]:
    any_host = rule.startswith("*")
    return re.compile(("" if any_host else r"(?:[^/]*\.)?") + ".*".join(map(re.escape, rule.split("*"))), re.DOTALL)


class RuleIndex:
    """Rules by rarest token; ``counts`` says how many addresses have a token."""

    def __init__(self, rules: Mapping[str, str], counts: Mapping[str, int]) -> None:
        self.by_token: dict[str | None, list[tuple[str, str, re.Pattern[str]]]] = defaultdict(list)
        for rule, verdict in rules.items():
            token = min(literal_tokens(rule), key=lambda t: (counts.get(t, 0), t), default=None)
            self.by_token[token].append((rule, verdict, _expression(rule)))

    def judge(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, ties by text, and its verdict; None twice if none does."""
        address = host + path
        tokens = {None, *_TOKEN.findall(address)}
        fitting = [(rule, verdict) for token in tokens if token in self.by_token for rule, verdict, expression in self.by_token[token] if expression.match(address)]
        return max(fitting, key=lambda r: (len(r[0]), r[0]), default=(None, None))


def token_counts(urls: DataFrame, url_col: str, rules: Mapping[str, str]) -> dict[str, int]:
    """In how many addresses each literal token of ``rules`` occurs."""
    wanted = sorted({token for rule in rules for token in literal_tokens(rule)})
    tokens = F.array_intersect(F.split(F.col(f"`{url_col}`"), "[^A-Za-z0-9]+"), F.array(*map(F.lit, wanted)).cast("array<string>"))
    return {r["token"]: r["count"] for r in urls.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()}


def _verdicts(url: Column, rules: RuleIndex, page_rules: RuleIndex) -> Column:
    @F.arrow_udf("host string, path string, rule string, page_rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for host, path in map(split_address, urls.to_pylist()):
            rule, verdict = rules.judge(host, path)
            page_rule, page_verdict = page_rules.judge(host, path) if rule is None else (None, None)
            rows.append((host, path, rule, page_rule, verdict or page_verdict or ALLOW))
        names = ("host", "path", "rule", "page_rule", "verdict")
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], pa.string()) for k in range(len(names))], list(names))

    return judge(url)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], page_rules: Mapping[str, str] = PAGE_RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every row's address.

    ``rules`` {rule: allow or block} come first; ``page_rules`` judge what they
    leave open, and what nothing fits is allowed.  Returns the id column, host,
    path, rule, page_rule and verdict.  A null address has an empty host and
    path; repeated rows are judged alike; other columns are ignored.
    """
    counts = token_counts(pages, url_col, {**rules, **page_rules})
    judged = _verdicts(F.col(f"`{url_col}`").cast("string"), RuleIndex(rules, counts), RuleIndex(page_rules, counts))
    return pages.select(F.col(f"`{id_col}`"), judged.alias("judged")).select(F.col(f"`{id_col}`"), "judged.*")
