"""Interfaces for user-supplied models. Each is a plain callable that Spark can pickle.

Models run inside tasks. A model that is expensive to load should be loaded lazily and cached in a
module-level variable, so that each Python worker loads it only once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from numpy.typing import ArrayLike


class SamplingSettings(NamedTuple):
    """Sampling parameters for a language model. None uses the model's default."""

    max_tokens: int
    temperature: float | None = None
    top_k: int | None = None
    top_p: float | None = None
    stop: tuple[str, ...] = ()


class Call(NamedTuple):
    """A request to a language model. `context` holds the values used to build the prompt; most models ignore it."""

    prompt: str
    settings: SamplingSettings
    context: Mapping[str, Any]
    attempt: int = 1


# Returns the model's raw text, or raises if the call fails.
LanguageModel = Callable[[Call], str]

# Returns the number of tokens in a text, according to the language model's tokenizer.
TokenCounter = Callable[[str], int]

# Each of these takes a batch of texts and returns one entry per text, in order:
# a vector, a row of logits, a list of token ids, or a list of (lemma, part of speech) pairs.
Encoder = Callable[[list[str]], ArrayLike]
Classifier = Callable[[list[str]], ArrayLike]
Tokenizer = Callable[[list[str]], Sequence[Sequence[int]]]
Tagger = Callable[[list[str]], Sequence[Sequence[tuple[str, str]]]]
