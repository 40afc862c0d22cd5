"""Secrets in texts, found through a trigram index.

From each rule's regular expression follow the trigrams that any match must
hold, as a choice of sets. Each batch of texts gets an inverted index of just
those trigrams; a rule looks up its sets, intersects their postings and runs
its expression over the remaining texts only. A rule from which no trigram
follows, like a run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass, field
from re import _constants as code
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.texts import blocks

SPANS = "array<struct<kind:string,start:int,end:int>>"
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    expression: re.Pattern = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "expression", re.compile(self.pattern, re.ASCII | re.I * self.any_case))

    def find(self, text: str) -> list[tuple[int, int]]:
        """Leftmost matches that don't overlap, without those whose group is too short."""
        return [m.span() for m in self.expression.finditer(text) if m.end(self.group) - m.start(self.group) >= self.least]


# Credentials in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
# A private key in armour reaches to its END line. If that is missing, it reaches over headers and base64 lines,
# which may be indented, quoted or joined by written-out line breaks; the last one may be short.
BETWEEN = r"""(?:\\[nrt]|[\s"'>#*+,|\\])"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{BETWEEN}*+[A-Za-z-]+:\x20[^\n\\]*+(?:\n|\\n))*+(?:{BETWEEN}*+[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"(?:{BETWEEN}++[A-Za-z0-9+/=]++(?=[\x20\t\r\"',]*(?:\n|\\|\Z)))?)?")
# Public formats of tokens and keys that services hand out.
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36}"),
    Rule("github", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("huggingface", r"hf_[A-Za-z0-9]{34,}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    # Credentials known by what stands before them.
    Rule("aws_secret", r"""(aws_)?secret_?access_?key["']?\x20*[:=]\x20*["']?[A-Za-z0-9/+]{40}""", any_case=True),
    Rule("bearer", r"""authorization["']?\x20*[:=]\x20*["']?bearer\x20+[A-Za-z0-9._~+/-]{16,}=*""", any_case=True),
    Rule("url_password", r"(postgres|postgresql|mysql|mariadb|mongodb|mongodb\+srv|redis|rediss|amqp|amqps)://[^\s:/@]*:[^\s/@]+@",
         any_case=True),
)
RULES = BASE_RULES + FORMAT_RULES


def forms(tree) -> set[str]:
    """The literal texts that a parsed expression may match, with GAP for whatever varies."""
    out = {""}
    for op, value in tree:
        part = {GAP}
        if op is code.LITERAL:
            part = {chr(value).lower()}
        elif op is code.SUBPATTERN:
            part = forms(value[-1])
        elif op is code.BRANCH:
            part = set().union(*map(forms, value[1]))
        elif op is code.MAX_REPEAT and value[:2] == (0, 1):
            part = {"", *forms(value[2])}
        elif op is code.MAX_REPEAT and value[0]:
            part = {f"{x}{GAP}" for x in forms(value[2])}
        out = {a + b for a in out for b in part}
    return out


def trigram_query(pattern: str) -> list[frozenset[bytes]] | None:
    """Sets of trigrams in lower case of which any match holds one whole set; None: scan fully."""
    sets = {frozenset(run[i:i + 3].encode() for run in form.split(GAP) for i in range(len(run) - 2))
            for form in forms(parser.parse(pattern))}
    return None if frozenset() in sets else sorted(sets, key=len)


class Scanner:
    """Finds the secrets of all rules in lists of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.wanted = np.zeros(1 << 24, bool)
        for trigram in itertools.chain(*(s for query in self.queries for s in query or ())):
            self.wanted[int.from_bytes(trigram)] = True

    def postings(self, texts: list[str]) -> dict[int, set[int]]:
        """For each trigram that a rule asks for, the texts that hold it."""
        parts = [text.encode().lower() for text in texts]
        data = np.frombuffer(b"\0".join([*parts, b"\0\0"]), np.uint8).astype(np.int32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hits = np.flatnonzero(self.wanted[trigrams])
        ends = np.cumsum([len(part) + 1 for part in parts])
        found: dict[int, set[int]] = {}
        for trigram, text in zip(trigrams[hits].tolist(), np.searchsorted(ends, hits, "right").tolist(), strict=True):
            found.setdefault(trigram, set()).add(text)
        return found

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's secrets by start, then in the order of the rules."""
        postings, spans = self.postings(texts), [[] for _ in texts]
        for order, (rule, query) in enumerate(zip(self.rules, self.queries, strict=True)):
            if query is None:
                candidates = range(len(texts))
            else:
                candidates = set().union(*(set.intersection(*(postings.get(int.from_bytes(t), set()) for t in s))
                                           for s in query))
            for i in candidates:
                spans[i] += [(start, order, end) for start, end in rule.find(texts[i])]
        return [[(self.rules[order].kind, start, end) for start, order, end in sorted(row)] for row in spans]


@functools.lru_cache(4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The scanner of a set of rules; a Python worker keeps it for its later tasks."""
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column as (kind, start, end) in code points; none in null texts."""

    def find(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row]
                for block in blocks(texts) for row in scanner(rules).scan(block)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return arrow_udf(find, SPANS)(text)


def mask_secrets(text: Column, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones by a single one. Null stays null."""

    def masked(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for block in blocks(texts):
            for row, spans in zip(block, scanner(rules).scan(block), strict=True):
                parts, done = [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [row[done:start], mask]
                    done = max(done, end)
                out.append("".join([*parts, row[done:]]))
        return pa.array(out, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return arrow_udf(masked, "string")(text)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and its secrets as an array of (kind, start, end).

    Null and empty texts have none, repeated rows stay, and columns other than
    doc_id and text are not looked at. Nothing is shuffled.
    """
    return documents.select("doc_id", secret_spans(F.col("text"), rules).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
