"""Test the glob automaton against regexes and site rules against a reference implementation."""

import re
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contractlake.llm.queries import url_verdicts
from contractlake.llm.url_filter import GlobAutomaton, Rule, apply_url_rules
from tests.llm.corpus import collect_by_id
from tests.samples import make_df

SITES = {
    ("com", "/"): "allow",
    ("example.com", "/en/"): "block",
    ("www.example.com", "/en/"): "allow",
    ("net", "/es/"): "block",
    ("net", "/fr/"): "block",
}


def matches_glob(glob: str, address: str) -> bool:
    def to_regex(part: str, wildcard: str) -> str:
        return "".join(
            {"*": wildcard + "*", "?": wildcard}.get(c, re.escape(c)) for c in part
        )

    host, _, path = glob.partition("/")
    host = to_regex(host if host.startswith("*.") else "." + host, "[^/]")
    return bool(re.fullmatch(f"{host}/{to_regex(path, '.')}", "." + address, re.DOTALL))


def collect_verdicts(
    urls: list[str | None], rules: list[Rule], **options
) -> list[tuple]:
    verdicts_df = apply_url_rules(
        make_df(list(enumerate(urls)), "doc_id long, url string"), rules, **options
    )
    return [(row["rule"], row["verdict"]) for row in collect_by_id(verdicts_df)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab.*?", max_size=4), st.text("añ/*?", max_size=5)),
        max_size=40,
    ),
    st.lists(
        st.tuples(st.text("abc.", max_size=4), st.text("añ😀/", max_size=5)), min_size=1
    ),
)
def test_first_match_agrees_with_regex_reference(glob_parts, url_parts):
    globs, addresses = ["/".join(parts) for parts in glob_parts], [
        "/".join(parts) for parts in url_parts
    ]
    addresses += [host for host, _ in url_parts]
    expected = [
        next(
            (n for n, glob in enumerate(globs) if matches_glob(glob, address)),
            len(globs),
        )
        for address in addresses
    ]
    assert GlobAutomaton(globs).first_match(pa.array(addresses)).tolist() == expected


def test_automaton_states_carry_across_machine_words():
    globs = [f"*.site{n}.org/{'deep/' * n}*" for n in range(60)]
    automaton = GlobAutomaton(globs)
    addresses = [f"www.site{n}.org/{'deep/' * 30}" for n in range(60)]
    assert len(automaton.start) > 100
    assert automaton.first_match(pa.array(addresses)).tolist() == [
        *range(31),
        *[60] * 29,
    ]


def test_longest_rule_takes_precedence_and_block_breaks_ties():
    rules = [
        Rule("a.org/x*", "allow"),
        Rule("a.org/*y", "block"),
        Rule("a.org/xzy", "allow", "own"),
    ]
    urls = [
        "http://a.org/x",
        "http://a.org/xy",
        "http://a.org/xzy",
        "http://b.org/",
        "a.org/x",
        None,
    ]
    assert collect_verdicts(urls, rules, default="block") == [
        ("a.org/x*", "allow"),
        ("a.org/*y", "block"),
        ("own", "allow"),
        *[(None, "block")] * 3,
    ]


def test_url_normalization_prevents_rule_bypass():
    rules = [Rule.site("block", "Example.org", "/ads/")]
    urls = [
        "HTTPS://me:secret@WWW.example.ORG.:8443/ads/1",
        "http://example.org//news/../%61ds/./",
        "http://ex%61mple.org/ads/x/..",
    ]
    assert collect_verdicts(urls, rules) == [("Example.org/ads/", "block")] * 3
    assert collect_verdicts(urls, rules, resolve=False) == [(None, "allow")] * 3


def test_glob_matching_avoids_catastrophic_backtracking():
    rules = [Rule("*/" + "*a" * 40 + "b", "block")]
    urls = [f"http://a.org/{'a' * 20_000}{suffix}" for suffix in "bc"]
    assert [verdict for _, verdict in collect_verdicts(urls, rules)] == [
        "block",
        "allow",
    ]


@pytest.mark.parametrize("rule", [("a.org", "block"), ("a.org/*", "deny")])
def test_rejects_invalid_rule(rule):
    with pytest.raises(ValueError, match="a.org"):
        Rule(*rule)


def test_url_verdicts_applies_longest_matching_site_rule(spark, tmp_path):
    hosts = "com .com xcom WWW.Example.COM a.www.example.com myexample.com a.net a.com:80 İ.NET"
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/1?q=/fr/",
        "?/en/",
        "#/",
        "/fr/\n",
        "/a.com/://b",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        *(f"x://{h}{p}" for h, p in product(hosts.split(), paths)),
    ]
    make_df(list(enumerate(urls)), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    for url, row in zip(
        urls,
        collect_by_id(url_verdicts(spark, str(tmp_path)), key="page_id"),
        strict=True,
    ):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matches = [
            s
            for s in SITES
            if f".{host}".endswith(f".{s[0]}") and path.startswith(s[1])
        ]
        site = max(matches, key=lambda site: len("".join(site)), default=None)
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            site and "".join(site),
        )
        assert row["verdict"] == SITES.get(site, "allow")


def test_site_rules_take_precedence_over_spam_rules(spark, tmp_path):
    urls = [
        "http://casino-x.com/",
        "http://casino-x.org/",
        "http://a.org/casino",
        "x://a.net:1/es/",
    ]
    make_df(list(enumerate(urls)), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert collect_by_id(verdicts_df, "verdict", "page_id") == [
        "allow",
        "block",
        "allow",
        "block",
    ]
