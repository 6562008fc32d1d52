"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def record(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Workbook sheets. `sheet_row` is a row's position in its sheet; manually entered values are read as strings.
SHEET_SCHEMAS = {
    "donor_master": record(
        sheet_row=LONG,
        donor_id=TEXT,
        gender=TEXT,
        age=TEXT,
        blood_group=TEXT,
        registration_date=TEXT,
        donation_frequency=TEXT,
        last_donation_date=TEXT,
        donor_status=TEXT,
    ),
    "donation_register": record(
        sheet_row=LONG,
        donation_id=TEXT,
        donation_date=TEXT,
        donor_id=TEXT,
        blood_group=TEXT,
        units_collected=TEXT,
        donation_type=TEXT,
        collection_source=TEXT,
        camp_id=TEXT,
        entered_at=TimestampNTZType(),
    ),
    "patient_master": record(
        sheet_row=LONG,
        patient_id=TEXT,
        age=INT,
        blood_group=TEXT,
        hospital_id=TEXT,
        remarks=TEXT,
    ),
    "hospital_master": record(
        sheet_row=LONG, hospital_id=TEXT, hospital_name=TEXT, town=TEXT
    ),
    "blood_issue_register": record(
        sheet_row=LONG,
        issue_id=TEXT,
        issue_date=DATE,
        hospital_id=TEXT,
        patient_id=TEXT,
        blood_group=TEXT,
        units_issued=INT,
    ),
    "monthly_inventory": record(
        sheet_row=LONG, stock_month=DATE, blood_group=TEXT, units_in_stock=INT
    ),
}

_TREE_NODE_SCHEMA = record(
    feature=TEXT,
    threshold=DOUBLE,
    category=TEXT,
    null_left=BOOLEAN,
    left_node=INT,
    right_node=INT,
    cover=LONG,
    probability=DOUBLE,
)

# Outputs of scoring services and previous training runs.
MODEL_STORE_SCHEMAS = {
    "donor_scores": record(
        score_id=LONG, donor_id=TEXT, scored_on=DATE, probability=DOUBLE
    ),
    "past_predictions": record(
        run_id=LONG,
        target_name=TEXT,
        model_name=TEXT,
        case_id=LONG,
        split_name=TEXT,
        fold_no=INT,
        outcome=INT,
        probability=DOUBLE,
    ),
    "metric_files": record(folder=TEXT, file_name=TEXT, file_text=TEXT),
    "saved_trees": record(
        tree_id=LONG, target_name=TEXT, nodes=ArrayType(_TREE_NODE_SCHEMA)
    ),
}

TABLE_SCHEMAS = SHEET_SCHEMAS | MODEL_STORE_SCHEMAS
