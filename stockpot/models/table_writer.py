"""Recipe generator adapter for models stored with the ``text_model`` table schema."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Collection
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpot.functions.pixels import average_pool
from stockpot.functions.tokens import (
    END_OF_TEXT_ID,
    VOCABULARY_SIZE,
    load_tokenizer,
    resolve_vocabulary_path,
)
from stockpot.models.contexts import ContextIndex, Successors
from stockpot.models.generation import DecodingPreset
from stockpot.models.text_model import ANY

# Maximum number of successor tokens in each of a generator's context caches. A token takes up to 400 bytes.
MAX_CACHED_TOKENS = 2**19


def _get_banned_ngram_tokens(token_ids: list[int], ngram_size: int) -> set[int]:
    """Return the token ids that would repeat an n-gram of length ``ngram_size`` already in ``token_ids``."""
    if not ngram_size:
        return set()
    prefix = token_ids[len(token_ids) - ngram_size + 1 :]
    return {
        token_ids[end]
        for end in range(ngram_size - 1, len(token_ids))
        if token_ids[end - ngram_size + 1 : end] == prefix
    }


class _BoundedCache(dict):
    """Cache that evicts all entries when their total size exceeds the limit."""

    def __init__(self):
        super().__init__()
        self._held, self._limit = 0, MAX_CACHED_TOKENS

    def keep(self, key: tuple, value: tuple | None, size: int) -> None:
        self._held += size + 1
        if self._held > self._limit:
            self.clear()
            self._held = size + 1
        self[key] = value


class TableRecipeGenerator:
    """A :class:`~stockpot.models.generation.RecipeGenerator` backed by a model table of any size."""

    def __init__(self, model: DataFrame):
        self._index = ContextIndex(model)
        self._vocabulary = resolve_vocabulary_path()
        self._listed = _BoundedCache()
        self._nuclei = _BoundedCache()

    def _successors(self, token_ids: list[int]) -> Successors:
        second_last, last = (ANY, ANY, *token_ids)[-2:]
        for context in ((second_last, last), (ANY, last), (ANY, ANY)):
            if context not in self._listed:
                successors = self._index.listed(*context)
                self._listed.keep(
                    context, successors, len(successors.tokens) if successors else 0
                )
            if self._listed[context]:
                return self._listed[context]
        raise LookupError("The text model lacks the rows that apply after any id")

    def _nucleus(
        self,
        successors: Successors,
        features: np.ndarray,
        banned: Collection[int],
        preset: DecodingPreset,
    ) -> tuple:
        """Return the top-p token ids, their cumulative weights, and the ids excluded from the ``ANY`` wildcard."""
        allowed_mask = ~np.isin(successors.tokens, list(banned))
        excluded = {*successors.tokens.tolist(), *banned}
        tokens = np.append(successors.tokens[allowed_mask], ANY)
        scores = np.append(successors.scores(features)[allowed_mask], 0)
        weights = np.exp((scores - scores.max()) / preset.temperature)
        weights[-1] *= VOCABULARY_SIZE - len(excluded)
        order = np.argsort(-scores, kind="stable")
        cum_weights = np.cumsum(weights[order])
        cutoff_index = order[
            np.searchsorted(cum_weights, preset.top_p * cum_weights[-1])
        ]
        nucleus_size = np.count_nonzero(scores >= scores[cutoff_index])
        return (
            tokens[order[:nucleus_size]].tolist(),
            cum_weights[:nucleus_size].tolist(),
            excluded,
        )

    def _sample(
        self,
        token_ids: list[int],
        features: np.ndarray,
        preset: DecodingPreset,
        rng: Random,
    ) -> list[int]:
        token = ANY
        while len(token_ids) < preset.max_length and token != END_OF_TEXT_ID:
            key = (preset.top_p, preset.temperature, *token_ids[-2:])
            banned = _get_banned_ngram_tokens(token_ids, preset.no_repeat)
            if banned or not (nucleus := self._nuclei.get(key)):
                successors = self._successors(token_ids)
                nucleus = self._nucleus(successors, features, banned, preset)
                if not banned and successors.weights is None:
                    self._nuclei.keep(key, nucleus, len(successors.tokens))
            tokens, cum_weights, excluded = nucleus
            token = tokens[bisect(cum_weights, rng.random() * cum_weights[-1])]
            while token == ANY:
                token = (
                    ANY
                    if (candidate := rng.randrange(VOCABULARY_SIZE)) in excluded
                    else candidate
                )
            token_ids = [*token_ids, token]
        return token_ids

    def _search(
        self, prompt_ids: list[int], features: np.ndarray, preset: DecodingPreset
    ) -> list[int]:
        """Run beam search over the model's explicit successor tokens.

        Returns the sequence with the highest mean log-probability among those that end or cannot be extended.
        """
        beams, finished = [(0.0, prompt_ids)], []
        while beams:
            next_beams = []
            for log_prob, token_ids in beams:
                successors, banned = self._successors(
                    token_ids
                ), _get_banned_ngram_tokens(token_ids, preset.no_repeat)
                scores = successors.scores(features)
                next_log_probs = scores + (
                    log_prob
                    - np.logaddexp.reduce(
                        scores, initial=np.log(VOCABULARY_SIZE - len(scores))
                    )
                )
                candidates = sorted(
                    zip(next_log_probs.tolist(), successors.tokens.tolist()),
                    reverse=True,
                )
                candidates = [
                    candidate for candidate in candidates if candidate[1] not in banned
                ][: preset.beams]
                if (
                    not candidates
                    or len(token_ids) >= preset.max_length
                    or END_OF_TEXT_ID in token_ids[len(prompt_ids) :][-1:]
                ):
                    finished.append(
                        (log_prob / max(1, len(token_ids) - len(prompt_ids)), token_ids)
                    )
                else:
                    next_beams += [
                        (score, [*token_ids, token]) for score, token in candidates
                    ]
            beams = sorted(next_beams, reverse=True)[: preset.beams]
        return max(finished)[1]

    def write(
        self, tensor: np.ndarray, preset: DecodingPreset, seed: int
    ) -> tuple[str, list[int]]:
        """Generate text and token ids, excluding the prompt, for one normalized image."""
        tokenizer = load_tokenizer(self._vocabulary)
        features = average_pool(tensor).ravel()
        prompt_ids = tokenizer.encode(pa.array([preset.prompt]))[0].as_py()
        if preset.beams > 1:
            token_ids = self._search(prompt_ids, features, preset)[len(prompt_ids) :]
        else:
            token_ids = self._sample(
                prompt_ids, features, preset, Random(seed % 2**64)
            )[len(prompt_ids) :]
        return (
            tokenizer.decode(pa.array([token_ids], pa.list_(pa.int32())))[0]
            .as_py()
            .decode(errors="replace"),
            token_ids,
        )
