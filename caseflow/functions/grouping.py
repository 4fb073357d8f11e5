"""Grouping of free-text procedure names into categories by ordered keyword rules."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from caseflow.functions.columns import ColumnOrName
from caseflow.functions.text import normalize_activity

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class ActivityRule:
    """Keyword rule that assigns ``label`` to matching activity names.

    ``label`` and ``terms`` match as substrings; ``words`` match only as whole words. All are lowercase literals.
    """

    label: str
    terms: tuple[str, ...] = ()
    words: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """The regular expression that matches any of the rule's keywords."""
        substring_patterns = [re.escape(term) for term in (self.label, *self.terms)]
        word_patterns = [
            f"(?<!{_WORD_CHARACTER}){re.escape(word)}(?!{_WORD_CHARACTER})"
            for word in self.words
        ]
        return "|".join(substring_patterns + word_patterns)


# The eight clinical categories with their keywords, in order of precedence.
CLINICAL_RULES = (
    ActivityRule(
        "pregnancy & fetal care",
        terms=(
            "pregnan",
            "prenatal",
            "amniotic",
            "fetal",
            "uterine fundal",
            "childbirth",
        ),
    ),
    ActivityRule(
        "mental/behavioral health",
        terms=(
            "depression",
            "patient health questionnaire",
            "phq",
            "anxiety",
            "mental health",
            "cognitive and behavioral therapy",
        ),
    ),
    ActivityRule(
        "substance/abuse screening",
        terms=(
            "substance use",
            "drug abuse",
            "alcohol use disorders identification test",
            "audit-c",
            "audit c",
            "auditc",
        ),
    ),
    ActivityRule(
        "renal/dialysis", terms=("renal dialysis", "hemodialysis", "haemodialysis")
    ),
    ActivityRule(
        "oncology therapy",
        terms=("chemotherapy", "radiation therapy", "teleradiotherapy"),
    ),
    ActivityRule(
        "cardiology procedures/tests",
        terms=(
            "electrical cardioversion",
            "electrocardiographic",
            "ecg",
            "echocardiography",
        ),
    ),
    ActivityRule(
        "imaging tests",
        words=("x-ray",),
        terms=(
            "radiograph",
            "mammography",
            "bone density scan",
            "computed tomography",
            "magnetic resonance",
            "ultrasound",
        ),
    ),
    ActivityRule(
        "lab tests / std panel",
        terms=(
            "hemoglobin",
            "hematocrit",
            "platelet count",
            "cytopathology",
            "smear",
            "chlamydia",
            "gonorrhea",
            "syphilis",
            "hepatitis",
            "human immunodeficiency virus",
        ),
        words=("hiv",),
    ),
)


def group_activity(
    activity: ColumnOrName, rules: Sequence[ActivityRule] = CLINICAL_RULES
) -> Column:
    """Return the label of the first rule matching the trimmed, lowercased name, or that name if none match."""
    name = normalize_activity(activity)
    return coalesce(
        *(when(name.rlike(rule.pattern), rule.label) for rule in rules), name
    )
