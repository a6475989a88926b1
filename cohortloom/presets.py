"""Clinical code lists and label scores that the built-in transforms use."""

from cohortloom.functions.flags import code_range

# ATC codes of ACE inhibitors: plain, with a diuretic, with a calcium channel blocker, other combinations.
ACE_INHIBITORS = (
    *code_range("C09AA", 1, 16),
    *code_range("C09BA", 1, 15),
    *code_range("C09BB", 2, 12),
    *code_range("C09BX", 1, 5),
)

# ATC codes of propranolol, metoprolol, atenolol, bisoprolol, nebivolol and carvedilol.
BETA_BLOCKERS = ("C07AA05", "C07AB02", "C07AB03", "C07AB07", "C07AB12", "C07AG02")

DRUG_CLASSES = {"ace": ACE_INHIBITORS, "beta": BETA_BLOCKERS}

# Dutch answers to "current smoker?": yes, no, unknown, and the placeholder for a missing answer.
SMOKING_SCORES = {"Ja": 1, "Nee": 0, "N.b.": 0, "missing": 0}
MISSING_LABEL = "missing"
