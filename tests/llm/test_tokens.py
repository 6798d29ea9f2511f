import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterlens.llm.tokens.encoding import Vocabulary
from rosterlens.llm.tokens.rollup import (
    TokenRollup,
    count_tokens,
    delete_delta,
    insert_delta,
    update_delta,
)
from tests.llm.support import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, text string"


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load("byte_bpe_50k.json"), Vocabulary.load("word_bpe_49k.json")]


@pytest.fixture
def counts(table, vocabularies):
    return lambda rows: count_tokens(
        with_conflicting_columns(table(SCHEMA, rows)), vocabularies
    )


def _compute_expected_totals(rows: list[tuple], vocabularies) -> dict:
    totals = {}
    for vocabulary in vocabularies:
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        for _, source, lang, text in rows:
            doc_stats = [
                1,
                len((text or "").encode()),
                len(tokenizer.encode(text or "").ids),
            ]
            key = (source, lang, vocabulary.version)
            totals[key] = tuple(np.add(totals.get(key, 0), doc_stats).tolist())
    return totals


def _collect_stored_totals(totals_df) -> dict:
    rows = totals_df.collect()
    assert max(Counter(row[:3] for row in rows).values(), default=1) == 1
    return {row[:3]: row[3:] for row in rows}


def test_cached_encoding_matches_full_text_tokenization(vocabularies):
    prefix_space_definition = vocabularies[0].definition.replace(
        'prefix_space":false', 'prefix_space":true'
    )
    assert prefix_space_definition != vocabularies[0].definition
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00aZs'.,1é\u0301Σß😀漢\u0085\u00a0\u1680\u2003\u2028\u3000"
    ]
    fragments += ["'s", "'ll", " the", "Ab", "12", " \n ", "!?", "<|", "—"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(6000)]
    texts += ["", "a", "some <|endoftext|> here", generate_text(1, 20_000)]
    for vocabulary in [
        *vocabularies,
        Vocabulary("with a prefix space", prefix_space_definition),
    ]:
        ids, offsets = vocabulary.encode(pa.array(texts))
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]
        assert vocabulary.encode(pa.array([""]))[1].tolist() == [0, 0]


def test_incremental_totals_match_full_recompute(spark, counts, vocabularies, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    unchanged = [(1, "web", "en", generate_text(1, 50_000)), (2, None, None, None)]
    unchanged += [(3, "web", "en", "")] * 2
    deleted = (4, "forum", "de", "Guten Tag")
    before = (5, "web", None, "a draft")
    after = (5, "web", "fr", "le texte final")
    inserted = (None, "books", "en", "Chapter one")

    assert rollup.commit(0, insert_delta(counts([*unchanged, deleted, before])))
    deltas = [
        delete_delta(counts([deleted])),
        update_delta(counts([before]), counts([after])),
    ]
    assert rollup.commit(1, *deltas, insert_delta(counts([inserted])))
    assert not TokenRollup(spark, str(tmp_path)).commit(1, *deltas)
    assert rollup.commit(2, insert_delta(counts([])))

    assert _collect_stored_totals(rollup.totals()) == _compute_expected_totals(
        [*unchanged, after, inserted], vocabularies
    )
    assert _collect_stored_totals(
        rollup.totals(after_batch=0)
    ) == _compute_expected_totals([*unchanged, deleted, before], vocabularies)


def test_failed_or_out_of_order_batch_is_not_committed(
    spark, counts, vocabularies, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    row = (1, "web", "en", "some words")
    assert rollup.totals().collect() == []
    with pytest.raises(ValueError, match="before batch 0"):
        rollup.commit(1, insert_delta(counts([row])))
    with pytest.raises(Exception, match="More was deleted"):
        rollup.commit(0, delete_delta(counts([row])))
    assert rollup.commit(0, insert_delta(counts([row])))
    assert _collect_stored_totals(rollup.totals()) == _compute_expected_totals(
        [row], vocabularies
    )
