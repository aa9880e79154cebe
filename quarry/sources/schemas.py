"""Declared schemas of the project tables.

Reading with a declared schema skips inference, fixes column types for every
job and makes a changed upstream file fail loudly instead of silently.
"""

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOAN_COLUMNS = [
    ("Loan_ID", _S), ("Gender", _S), ("Married", _S), ("Dependents", _S),
    ("Education", _S), ("Self_Employed", _S), ("ApplicantIncome", _I),
    ("CoapplicantIncome", _I), ("LoanAmount", _I), ("Loan_Amount_Term", _I),
    ("Credit_History", _I), ("Property_Area", _S),
]
LOAN_HISTORY = _schema(*LOAN_COLUMNS, ("Loan_Status", _S))
LOAN_REQUESTS = _schema(*LOAN_COLUMNS)

CAR_LISTINGS = _schema(
    ("listing_id", _L), ("dateCrawled", _TS), ("name", _S), ("seller", _S),
    ("offerType", _S), ("price", _S), ("abtest", _S), ("vehicleType", _S),
    ("yearOfRegistration", _I), ("gearbox", _S), ("powerPS", _I), ("model", _S),
    ("kilometer", _I), ("monthOfRegistration", _I), ("fuelType", _S), ("brand", _S),
    ("notRepairedDamage", _S), ("dateCreated", _TS), ("postalCode", _I), ("lastSeen", _TS),
)

HOMES = _schema(
    ("id", _L), ("date", _S), ("price", _D), ("bedrooms", _I), ("bathrooms", _D),
    ("sqft_living", _I), ("sqft_lot", _I), ("floors", _D), ("waterfront", _I),
    ("view", _I), ("condition", _I), ("grade", _I), ("sqft_above", _I),
    ("sqft_basement", _I), ("yr_built", _I), ("yr_renovated", _I), ("zipcode", _I),
    ("lat", _D), ("long", _D), ("sqft_living15", _I), ("sqft_lot15", _I),
)

CHAPTERS = _schema(("chapter_id", _I), ("course_id", _L), ("position", _I),
                   ("title", _S), ("minutes", _I))
CHAPTER_VIEWS = _schema(("user_id", _L), ("chapter_id", _I), ("viewed_at", _TS))

LOG_LINES = _schema(("received_at", _TS), ("value", _S))
TEXT_LINES = _schema(("line_id", _L), ("path", _S), ("line_no", _I), ("value", _S))
NUMBERED_LINES = _schema(("line_id", _L), ("value", _S))

# JSON people records, bound by name.
PEOPLE = _schema(("name", _S), ("age", _L))

TABLE_SCHEMAS = {
    "loan_history": LOAN_HISTORY,
    "loan_requests": LOAN_REQUESTS,
    "car_listings": CAR_LISTINGS,
    "homes": HOMES,
    "chapters": CHAPTERS,
    "chapter_views": CHAPTER_VIEWS,
    "log_lines": LOG_LINES,
    "text_lines": TEXT_LINES,
    "purchase_lines": NUMBERED_LINES,
    "station_lines": NUMBERED_LINES,
    "people_lines": NUMBERED_LINES,
}
