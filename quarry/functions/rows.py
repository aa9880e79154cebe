"""Row-level derivations: concatenation, loan arithmetic and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_to_text(cols: list[str], sep: str = "", prefix: str = "",
                null_text: str = "null") -> Column:
    """Concatenate fields into one text, writing a null field as ``null_text``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols]
    joined = F.concat_ws(sep, *parts)
    return F.concat(F.lit(prefix), joined) if prefix else joined


def total_income(applicant: str = "ApplicantIncome", coapplicant: str = "CoapplicantIncome") -> Column:
    return F.col(applicant).cast("long") + F.col(coapplicant).cast("long")


def flat_emi(amount: str = "LoanAmount", term: str = "Loan_Amount_Term", rate: float = 0.09) -> Column:
    """``P * r * (1+r)^n / (1+r)^(n-1)``: an instalment that ignores the term (``P * r * (1+r)``)."""
    p, n = F.col(amount).cast("double"), F.col(term).cast("double")
    growth = F.lit(1.0 + rate)
    return p * F.lit(rate) * F.pow(growth, n) / F.pow(growth, n - 1)


def amortized_emi(amount: str = "LoanAmount", term: str = "Loan_Amount_Term",
                  yearly_rate: float = 0.09) -> Column:
    """Monthly instalment of an amortized loan, ``P r (1+r)^n / ((1+r)^n - 1)``, r monthly.

    Null when the term is 0 (or missing).
    """
    r = yearly_rate / 12
    p, n = F.col(amount).cast("double"), F.col(term).cast("double")
    growth = F.pow(F.lit(1.0 + r), n)
    return F.when(n != 0, p * F.lit(r) * growth / (growth - 1))
