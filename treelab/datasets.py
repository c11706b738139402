"""Feature specs for the datasets used by the built-in jobs."""

from treelab.spec import FeatureSpec

# Household census responses, in CSV column order. The label is the income bracket.
CENSUS = FeatureSpec(
    fields=(
        "age",
        "workclass",
        "fnlwgt",
        "education",
        "education_num",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "capital_gain",
        "capital_loss",
        "hours_per_week",
        "native_country",
    ),
    categorical=(
        "workclass",
        "education",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
        "native_country",
    ),
)

# Two fields that are redundant with education and marital status, plus the sampling weight.
CENSUS_REDUNDANT = ("education_num", "relationship", "fnlwgt")
CENSUS_CORE = CENSUS.without(*CENSUS_REDUNDANT)

# Credit card accounts: cardholder attributes and six months of repayment status, bills and payments.
CREDIT = FeatureSpec(
    fields=(
        "limit_bal",
        "sex",
        "education",
        "marriage",
        "age",
        *(f"pay_{month}" for month in (0, 2, 3, 4, 5, 6)),
        *(f"bill_amt{month}" for month in range(1, 7)),
        *(f"pay_amt{month}" for month in range(1, 7)),
    ),
    label="default_payment_next_month",
)

# Furniture: predict shape from either height or hand rest type.
SHAPE_BY_HEIGHT = FeatureSpec(fields=("height",), label="shape")
SHAPE_BY_HAND_REST = FeatureSpec(
    fields=("hand_rest",), categorical=("hand_rest",), label="shape"
)
