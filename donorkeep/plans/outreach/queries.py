"""Queries that build risk tiers, outreach plans and call lists from the score feed."""

from pyspark.sql import DataFrame, SparkSession

from donorkeep.functions.literals import date_literal
from donorkeep.operators import outreach
from donorkeep.operators.outreach import PROBABILITY
from donorkeep.sources.files import write_csv
from donorkeep.sources.storage import materialize, output_folder
from donorkeep.sources.tables import read_table
from donorkeep.workbook import Workbook

_PLAN_COLUMNS = ("donor_id", PROBABILITY, "risk_category", "recommended_interventions")
