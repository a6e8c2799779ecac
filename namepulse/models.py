"""Built-in named entity recognizers for ``operators.recognizer.ModelExtractor``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import regex

from namepulse.operators.recognizer import ModelLoader, Recognizer

DEFAULT_SPACY_MODEL = "en_core_web_sm"

_CAPITALIZED_WORDS_PATTERN = regex.compile(r"(?<!\p{L})\p{Lu}\p{L}*(?: \p{Lu}\p{L}*)*")
_COMPANY_SUFFIXES = {"Bank", "Group", "Holdings", "Labs"}


def capitalized_runs() -> Recognizer:
    """Load a rule-based recognizer that needs no model files, for trying out the jobs.

    A sequence of capitalized words is labelled ``ORG`` if it ends with a company suffix, otherwise
    ``PERSON`` if it has two words, and otherwise ``MISC``. Text containing a backslash is rejected
    as not fully unescaped.
    """

    def recognize(text: str) -> list[tuple[str, str]]:
        if "\\" in text:
            raise ValueError("the text contains a backslash")
        return [
            (span, _infer_entity_label(span.split(" ")))
            for span in _CAPITALIZED_WORDS_PATTERN.findall(text)
        ]

    return recognize


def _infer_entity_label(words: list[str]) -> str:
    if words[-1] in _COMPANY_SUFFIXES:
        return "ORG"
    return "PERSON" if len(words) == 2 else "MISC"


def spacy_model(name: str = DEFAULT_SPACY_MODEL) -> ModelLoader:
    """Return a loader for a pretrained spaCy pipeline, which must be installed on the executors."""
    return partial(_SpacyRecognizer, name)


class _SpacyRecognizer:
    def __init__(self, name: str) -> None:
        try:
            import spacy
        except ImportError as error:
            raise ImportError(
                f"the model {name} needs spaCy on every executor"
            ) from error
        self._pipeline = spacy.load(name)

    def __call__(self, text: str) -> list[tuple[str, str]]:
        return next(self.many([text]))

    def many(self, texts: list[str]) -> Iterator[list[tuple[str, str]]]:
        for document in self._pipeline.pipe(texts):
            yield [(span.text, span.label_) for span in document.ents]
