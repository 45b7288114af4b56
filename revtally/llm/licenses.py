"""Licence notice detection by patience alignment against templates. Requires no shuffle."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.llm.arrays import sizes_to_offsets, iter_text_chunks
from revtally.llm.frames import select_text_columns
from revtally.llm.license_templates import TEMPLATES, LicenseTemplate
from revtally.llm.patience import PositionPair, align_words

_WORD_PATTERN = re.compile(r"([^\W_]+)")
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class LicenseNotice(NamedTuple):
    """A notice at characters `[start, end)`. `coverage` is the fraction of template words matched."""

    license: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, all `notices` in its text, and the best `license` and `coverage`.

    Matching ignores case, punctuation and line breaks. A notice must match at least `min_coverage`
    of its template's words in order, and the matches must make up at least that fraction of the
    words it spans. Overlaps are resolved by the highest alignment score (matched minus unmatched
    words), then by template order.

    A null or empty text has no notices, a null licence and a coverage of 0. The best notice is the
    first one with the highest coverage. Duplicate rows and rows with null ids are preserved. Other
    columns are not read.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            has_anchor = pc.match_substring_regex(
                chunk["text"], scanner.any_cue, ignore_case=True
            )
            texts = pc.if_else(
                has_anchor.fill_null(False), chunk["text"], ""
            ).to_pylist()
            notices = pa.array(
                [scanner.notices(text) if text else [] for text in texts], _NOTICES_TYPE
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "notices": notices})

    schema = "array<struct<license string, coverage double, start long, end long>>"
    max_coverage = F.array_max("notices.coverage")
    best_notice = F.try_element_at(
        "notices", F.array_position("notices.coverage", max_coverage).cast("int")
    )
    return (
        select_text_columns(docs)
        .mapInArrow(scan_partition, f"doc_id long, notices {schema}")
        .select(
            "doc_id",
            best_notice["license"].alias("license"),
            F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
            "notices",
        )
    )


class LicenseScanner:
    """Aligns each template with the words around every occurrence of its anchor word.

    The anchor (or cue) is the template's longest required word. Every notice contains it, so
    searching only around anchors misses nothing and keeps the work linear in the text length.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._min_coverage = min_coverage
        self._by_cue = defaultdict(list)
        for template_index, template in enumerate(templates):
            required, words = (
                _WORD_PATTERN.findall(field.lower()) for field in template[1:]
            )
            if not required or not set(required) <= set(words):
                raise ValueError(
                    f"{template.license} must require some of its own words"
                )
            entry = (template_index, template.license, set(required), words)
            self._by_cue[max(required, key=len)].append(entry)
        self.any_cue = f"(^|[^a-z0-9])({'|'.join(self._by_cue)})([^a-z0-9]|$)"

    def notices(self, text: str) -> list[LicenseNotice]:
        """Return the non-overlapping notices in `text`, ordered by position."""
        parts = _WORD_PATTERN.split(text)
        words = [word.lower() for word in parts[1::2]]
        candidates = set()
        for anchor_pos in [
            pos for pos, word in enumerate(words) if word in self._by_cue
        ]:
            for template_index, license_id, required, template in self._by_cue[
                words[anchor_pos]
            ]:
                if pairs := self._match(words, anchor_pos, required, template):
                    first, last = pairs[0][0], pairs[-1][0]
                    n_unmatched = (len(template) - len(pairs)) + (
                        last - first + 1 - len(pairs)
                    )
                    coverage = len(pairs) / len(template)
                    candidates.add(
                        (
                            n_unmatched - len(pairs),
                            template_index,
                            first,
                            last,
                            license_id,
                            coverage,
                        )
                    )

        offsets = sizes_to_offsets([len(part) for part in parts]).tolist()
        notices = []
        is_covered = np.zeros(len(words), bool)
        for _, _, first, last, license_id, coverage in sorted(candidates):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                notices.append(
                    LicenseNotice(
                        license_id,
                        coverage,
                        offsets[2 * first + 1],
                        offsets[2 * last + 2],
                    )
                )
        return sorted(notices, key=lambda notice: notice.start)

    def _match(
        self, words: list[str], anchor_pos: int, required: set, template: list[str]
    ) -> list[PositionPair]:
        """Return the best alignment of the template anchored at `anchor_pos`, or [] if none qualifies.

        A zero-margin window is also tried. It excludes the surrounding text, which could otherwise
        repeat the notice's words and stop them from being unique.
        """
        max_margin = int(len(template) / self._min_coverage) - len(template)
        best = []
        for start in (
            anchor_pos - offset
            for offset, word in enumerate(template)
            if word == words[anchor_pos]
        ):
            for margin in (0, max_margin):
                window_start = max(start - margin, 0)
                window = words[window_start : start + len(template) + margin]
                window_words = set(window)
                max_matches = sum(map(window_words.__contains__, template))
                cannot_match = (
                    max_matches / len(template) < self._min_coverage
                    or not required <= window_words
                )
                if cannot_match or max_matches <= len(best):
                    continue
                pairs = _trim_outlier_matches(
                    [(window_start + i, j) for i, j in align_words(window, template)]
                )
                span_length = pairs[-1][0] - pairs[0][0] + 1 if pairs else 0
                meets_coverage = (
                    len(pairs) / max(len(template), span_length) >= self._min_coverage
                )
                if meets_coverage and required <= {template[j] for _, j in pairs}:
                    best = max(best, pairs, key=len)
        return best


def _trim_outlier_matches(pairs: list[PositionPair]) -> list[PositionPair]:
    """Drop leading and trailing matches whose gap in the text exceeds the template's by over 2 words."""

    def is_outlier(pair: PositionPair, neighbour: PositionPair) -> bool:
        return abs(pair[0] - neighbour[0]) > abs(pair[1] - neighbour[1]) + 2

    while len(pairs) > 1 and is_outlier(pairs[0], pairs[1]):
        pairs = pairs[1:]
    while len(pairs) > 1 and is_outlier(pairs[-1], pairs[-2]):
        pairs = pairs[:-1]
    return pairs
