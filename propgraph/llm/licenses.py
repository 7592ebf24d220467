"""License detection using conditional compression.

A text block containing a license compresses better when zstandard uses that license's text as a dictionary. Each
candidate block is compressed with every template as a raw dictionary, and the templates are ranked by bytes
saved. Compression barely distinguishes "version 2" from "version 3" and may save nothing on a one-line notice,
so every template is then aligned with the block word by word, in rank order. A template is skipped only if it
shares too few words with the block to match or to outscore the current best match.

The scan runs in a single pass with no shuffle. Texts without a cue word are never sent from the JVM to Python.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, arrow_udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from propgraph.llm.license_templates import (
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)
from propgraph.operators.frames import column

# A candidate block extends on each side of a cue match by the longest template's length plus CONTEXT_CHARS.
# The pattern behaves the same in Java and Python.
CUE_PATTERN = r"(?i)licen[sc]e|copyright|rights\s+reserved|redistribut|permission|public\s+domain|commons|cc[\s-]by|cc0"
CONTEXT_CHARS = 400

FINDING_SCHEMA = (
    "struct<license string, form string, start int, end int, status string, "
    "reduction double, coverage double, differences array<string>>"
)

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "http": "https",
}
_COMPRESSION_LEVEL = 9
_BLOCK_CACHE_SIZE = 1024
# Unrelated sentences can share this many leading words by chance, e.g. "This program is".
_CHANCE_MATCH_WORDS = 3


class _Match(NamedTuple):
    """A template match spanning word indices ``first`` to ``last`` (inclusive) of a block."""

    template: Template
    first: int
    last: int
    status: str
    reduction: float
    n_equal: int
    coverage: float
    differences: list[str]

    @property
    def merit(self) -> float:
        """Matched words minus differences, halved if altered so a confirmed match of similar length ranks higher."""
        return (self.n_equal - len(self.differences)) / (1 + (self.status == "altered"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    cue: str = CUE_PATTERN,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return each document's id, sorted confirmed ``licenses``, and all ``findings`` in order of appearance.

    A template matches if a block contains, in order, at least ``min_coverage`` of its words or of its grant's
    words, regardless of compression savings. Each finding has a span in code points, its ``coverage`` and
    ``differences`` relative to the full template, and a ``status``: ``exact``, ``reworded``, ``partial`` (leading
    or trailing text outside the grant is missing), or ``altered`` (a negation, version or license name differs).
    Altered findings are reported but do not count towards ``licenses``.

    Null and empty texts have no findings, and texts are never truncated. Ties are broken by higher compression
    savings, then by template order.
    Null and duplicate ids are passed through. Other columns are ignored, and empty input returns no rows.
    """
    for template in templates:
        if not re.search(cue, template.wording):
            raise ValueError(
                f"The cue would miss the {template.form} of {template.license}"
            )
    result_type = DataType.fromDDL(f"array<{FINDING_SCHEMA}>")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(templates, cue, min_coverage)
        for texts in batches:
            yield pa.array(
                [scanner.scan(doc_text) for doc_text in texts.to_pylist()], arrow_type
            )

    candidate_text = when(column(text).rlike(cue), column(text)).otherwise("")
    scanned_df = docs.select(
        column(id_column), scan_batches(candidate_text).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding["status"] != "altered")
    licenses = array_sort(array_distinct(confirmed["license"]))
    return scanned_df.select(column(id_column), licenses.alias("licenses"), "findings")


def candidate_blocks(
    text: str, cue: re.Pattern, context_chars: int = CONTEXT_CHARS
) -> Iterator[tuple[int, int]]:
    """Yield the spans within ``context_chars`` characters of a cue match, merging any that overlap."""
    start = end = None
    for cue_match in cue.finditer(text):
        if end is not None and cue_match.start() - context_chars > end:
            yield start, end
            start = None
        if start is None:
            start = max(0, cue_match.start() - context_chars)
        end = min(len(text), cue_match.end() + context_chars)
    if start is not None:
        yield start, end


def _normalize_words(words: Sequence[str]) -> tuple[str, ...]:
    return tuple(_SPELLINGS.get(word, word) for word in map(str.lower, words))


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(
        self, template: Template, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.template = template
        self.words = _normalize_words(_WORD.findall(template.wording))
        grant_start = len(
            _WORD.findall(template.wording[: template.wording.index(template.grant)])
        )
        self.grant = range(
            grant_start,
            grant_start + len(_WORD.findall(template.grant or template.wording)),
        )
        self._counts = Counter(self.words)
        content = " ".join(self.words).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self._full_saving = max(
            1,
            len(baseline_compressor.compress(content))
            - len(self._compressor.compress(content)),
        )

    def reduction(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on a block as a fraction of the bytes saved on the template itself."""
        return (
            baseline_size - len(self._compressor.compress(block))
        ) / self._full_saving

    def n_shared(self, block_counts: Counter) -> int:
        """Count the words shared with a block, ignoring order. This is an upper bound for any alignment."""
        return sum(
            min(self._counts[word], block_counts[word])
            for word in self._counts.keys() & block_counts.keys()
        )


class _Scanner:
    """Per-task scanner that holds the compressors and caches results for blocks repeated across documents."""

    def __init__(self, templates: Sequence[Template], cue: str, min_coverage: float):
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._dictionaries = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._cue = re.compile(cue)
        self._min_coverage = min_coverage
        self._stride = 2 * max(
            (len(compiled.words) for compiled in self._dictionaries), default=1
        )
        self._reach = CONTEXT_CHARS + max(
            (len(template.wording) for template in templates), default=0
        )
        self._identify = lru_cache(_BLOCK_CACHE_SIZE)(self._best_match)

    def scan(self, text: str) -> list[tuple]:
        """Return the license findings for a single text."""
        findings = []
        for block in candidate_blocks(text, self._cue, self._reach):
            tokens = list(_WORD.finditer(text, *block))
            for match in self._matches_in_block(
                _normalize_words([token.group() for token in tokens])
            ):
                span = tokens[match.first].start(), tokens[match.last].end()
                details = (
                    match.status,
                    match.reduction,
                    match.coverage,
                    match.differences,
                )
                findings.append(
                    (match.template.license, match.template.form, *span, *details)
                )
        return findings

    def _matches_in_block(self, words: tuple[str, ...]) -> Iterator[_Match]:
        """Scan a block in linear time, using sliding windows that overlap by more than the longest template."""
        start = 0
        while start < len(words):
            midpoint = start + self._stride
            matches = [
                match
                for match in self._matches(words, start, midpoint + self._stride)
                if match.first < midpoint
            ]
            yield from matches
            start = max(midpoint, matches[-1].last + 1) if matches else midpoint

    def _matches(
        self, words: tuple[str, ...], start: int, stop: int
    ) -> Iterator[_Match]:
        """Find the best match in ``words[start:stop]`` and recurse on both sides, yielding matches in text order."""
        match = self._identify(words[start:stop])
        if match:
            yield from self._matches(words, start, start + match.first)
            yield match._replace(first=start + match.first, last=start + match.last)
            yield from self._matches(words, start + match.last + 1, stop)

    def _best_match(self, words: tuple[str, ...]) -> _Match | None:
        block_text = " ".join(words)
        if not self._cue.search(block_text):
            return None
        block = block_text.encode()
        counts = Counter(words)
        candidates = [
            compiled
            for compiled in self._dictionaries
            if compiled.n_shared(counts) / len(compiled.grant) >= self._min_coverage
        ]
        baseline_size = len(self._plain.compress(block))
        ranked = sorted(
            (
                (compiled.reduction(block, baseline_size), compiled)
                for compiled in candidates
            ),
            key=lambda x: -x[0],
        )
        best = None
        for reduction, compiled in ranked:
            if best and compiled.n_shared(counts) <= best.merit:
                continue
            match = _match_template(compiled, words, reduction, self._min_coverage)
            if match and (not best or match.merit > best.merit):
                best = match
        return best


def _match_template(
    compiled: _CompiledTemplate,
    words: tuple[str, ...],
    reduction: float,
    min_coverage: float,
) -> _Match | None:
    """Align the full template with ``words``, anchored on its grant's longest matching run, and list the differences."""
    expected, grant = compiled.words, compiled.grant
    anchor = SequenceMatcher(None, expected, words, autojunk=False).find_longest_match(
        grant.start, grant.stop
    )
    if not anchor.size:
        return None
    margin = 2 + len(grant) // 3
    offset = anchor.b - anchor.a
    grant_runs = _align(
        expected,
        grant,
        words,
        range(max(0, offset + grant.start - margin), offset + grant.stop + margin),
    )
    runs = (
        _extend_alignment(grant_runs, compiled, words, min_coverage)
        if len(grant) < len(expected)
        else grant_runs
    )
    n_matched, n_grant_matched = (
        sum(run.size for run in alignment) for alignment in (runs, grant_runs)
    )
    if max(n_matched / len(expected), n_grant_matched / len(grant)) < min_coverage:
        return None
    first = runs[0].b
    last = runs[-1].b + runs[-1].size - 1
    start = runs[0].a
    stop = runs[-1].a + runs[-1].size

    preceding_words = words[max(0, first - max(0, start - grant.start) - 1) : first]
    negations = tuple(word for word in preceding_words if word in NEGATIONS)
    gaps = [
        (expected[prev.a + prev.size : curr.a], words[prev.b + prev.size : curr.b])
        for prev, curr in pairwise(runs)
    ]
    changed_words = {
        *negations,
        *expected[grant.start : start],
        *expected[stop : grant.stop],
    }
    changed_words.update(word for dropped, added in gaps for word in dropped + added)
    changes = [(expected[:start], negations), *gaps, (expected[stop:], ())]
    differences = [
        f"{' '.join(old)} -> {' '.join(new)}".strip()
        for old, new in changes
        if old or new
    ]
    if changed_words & _decisive_words(compiled):
        status = "altered"
    elif min(start, grant.start) > 0 or max(stop, grant.stop) < len(expected):
        status = "partial"
    else:
        status = "reworded" if differences else "exact"
    return _Match(
        compiled.template,
        first,
        last,
        status,
        reduction,
        n_matched,
        n_matched / len(expected),
        differences,
    )


def _align(
    expected: tuple[str, ...],
    template_range: range,
    words: tuple[str, ...],
    search_range: range,
) -> list[Match]:
    """Return the matching runs, in order, between a range of the template and a range of ``words``."""
    matcher = SequenceMatcher(
        None,
        expected[template_range.start : template_range.stop],
        words[search_range.start : search_range.stop],
        autojunk=False,
    )
    return [
        Match(template_range.start + a, search_range.start + b, size)
        for a, b, size in matcher.get_matching_blocks()[:-1]
    ]


def _extend_alignment(
    grant_runs: list[Match],
    compiled: _CompiledTemplate,
    words: tuple[str, ...],
    min_coverage: float,
) -> list[Match]:
    """Extend a grant's alignment in both directions for as long as the text matches the template.

    Each extension ends where matched minus unmatched words peaks, since common words like "the" match by chance.
    A second copy of the grant is treated as a separate license statement.
    """
    expected = compiled.words
    grant_counts = Counter(expected[i] for i in compiled.grant)

    def find_extension(
        template_words: tuple[str, ...], text_words: tuple[str, ...]
    ) -> list[Match]:
        runs = _align(
            template_words,
            range(len(template_words)),
            text_words,
            range(2 * len(template_words)),
        )
        scores = [0]
        for prev, curr in pairwise([Match(0, 0, 0), *runs]):
            added = text_words[prev.b + prev.size : curr.b]
            if (
                grant_counts & Counter(added)
            ).total() / grant_counts.total() >= min_coverage:
                break
            scores.append(
                scores[-1] + curr.size - max(curr.a - prev.a - prev.size, len(added))
            )
        return (
            runs[: scores.index(max(scores))]
            if max(scores) > min(_CHANCE_MATCH_WORDS, len(template_words) - 1)
            else []
        )

    first_run = grant_runs[0]
    last_run = grant_runs[-1]
    template_end = last_run.a + last_run.size
    text_end = last_run.b + last_run.size
    leading_runs = find_extension(
        expected[: first_run.a][::-1], words[: first_run.b][::-1]
    )
    return [
        *(
            Match(
                first_run.a - run.a - run.size, first_run.b - run.b - run.size, run.size
            )
            for run in reversed(leading_runs)
        ),
        *grant_runs,
        *(
            Match(template_end + run.a, text_end + run.b, run.size)
            for run in find_extension(expected[template_end:], words[text_end:])
        ),
    ]


def _decisive_words(compiled: _CompiledTemplate) -> frozenset[str]:
    """Return ``DECISIVE_WORDS`` plus the template's version numbers, excluding clause numbers in full license texts."""
    is_full_text = compiled.template.form == "text"
    numeric_bigrams = (
        (prev_word, word)
        for prev_word, word in pairwise(compiled.words)
        if word[-1].isdigit()
    )
    return DECISIVE_WORDS | {
        word
        for prev_word, word in numeric_bigrams
        if prev_word == "version" or not is_full_text
    }
