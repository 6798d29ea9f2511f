"""Category labels and the default report date shared by all jobs."""

from datetime import date

# The default as-of date for calculating tenure and waiting times.
REPORT_DATE = date(2025, 1, 1)

# Default categorical values for employee records; levels are ordered from lowest to highest.
DEPARTMENTS = (
    "Engineering",
    "Sales",
    "Marketing",
    "HR",
    "Finance",
    "Operations",
    "Product",
    "Legal",
)
LEVELS = ("Junior", "Mid", "Senior", "Lead", "Manager", "Director", "VP")
GENDERS = ("Male", "Female", "Non-binary")

# The two genders compared in pay gap calculations and promotion tests.
MALE, FEMALE = GENDERS[:2]
