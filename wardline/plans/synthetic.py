"""Generate synthetic source tables of any size for dry runs and load tests.

Every value is derived from a hash of the seed and the row id, so tables are generated in parallel,
reference each other without a join, and are reproducible on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    isnull,
    lit,
    when,
)

from wardline.functions.draws import SeededRandom, in_exact_sample
from wardline.operators.cleaning import conform
from wardline.operators.defects import inject_duplicates, inject_nulls, inject_orphans
from wardline.schema import (
    ADMISSIONS,
    APPOINTMENTS,
    BILLING,
    DEPARTMENTS,
    DOCTORS,
    GENDERS,
    INSURANCE_TYPES,
    PATIENTS,
    STATUSES,
    VISIT_TYPES,
    Table,
)

# Row counts and injected defect counts per scale unit.
ROWS_PER_UNIT = {
    PATIENTS: 500,
    DOCTORS: 50,
    APPOINTMENTS: 800,
    ADMISSIONS: 300,
    BILLING: 350,
}
NULL_AGES_PER_UNIT = 10
DUPLICATE_PATIENTS_PER_UNIT = 3
ORPHAN_APPOINTMENTS_PER_UNIT = 5

# Inclusive ranges for generated values.
AGE_RANGE = (0, 95)
EXPERIENCE_YEARS_RANGE = (1, 35)
STAY_DAYS_RANGE = (1, 20)
CHARGE_RANGE = (500, 20_000)
MAX_COVER_PERCENT = 80
OUTPATIENT_SHARE = 5 / 305
REGISTRATION_YEARS = 3
ACTIVITY_YEARS = 2

SYLLABLES = tuple("al bre cor da en fi gan ho is jo ka lun mi nor pe ru sa tev".split())
CITY_SUFFIXES = ("bury", "field", "ford", "haven", "ton")
GRADES = ("Resident", "Attending", "Consultant", "Chief")
SPECIALTIES = ("acute care", "diagnostics", "rehabilitation", "research", "surgery")
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Generator:
    """Generate source tables at scale factor ``units``, dated up to ``as_of``."""

    spark: SparkSession
    units: int
    as_of: date
    seed: int = 42

    def size(self, table: Table) -> int:
        """Return the number of ids in a table. Ids start at 1."""
        return ROWS_PER_UNIT[table] * self.units

    def period(self, years: int) -> tuple[date, date]:
        """Return the inclusive date range covering ``years`` years and ending on the as-of date."""
        return self.as_of - timedelta(days=365 * years - 1), self.as_of

    def patients(self) -> DataFrame:
        """Generate patients across all ages, genders and insurance types."""
        rng = self._draws(PATIENTS)
        return self._rows(
            PATIENTS,
            name=_generate_person_name(rng, "patient"),
            age=rng.integer("age", *AGE_RANGE),
            gender=rng.choice("gender", GENDERS),
            city=concat(
                _generate_word(rng, "city", 2), rng.choice("city ending", CITY_SUFFIXES)
            ),
            registration_date=rng.day("registration", *self.period(REGISTRATION_YEARS)),
            insurance_type=rng.choice("insurance", INSURANCE_TYPES),
        )

    def doctors(self) -> DataFrame:
        """Generate doctors distributed uniformly across departments."""
        rng = self._draws(DOCTORS)
        return self._rows(
            DOCTORS,
            name=_generate_person_name(rng, "doctor"),
            department=rng.choice("employing department", DEPARTMENTS),
            specialization=concat_ws(
                ", ", rng.choice("grade", GRADES), rng.choice("field", SPECIALTIES)
            ),
            experience_years=rng.integer("experience", *EXPERIENCE_YEARS_RANGE),
        )

    def appointments(self) -> DataFrame:
        """Generate appointments between random patients and doctors."""
        rng = self._draws(APPOINTMENTS)
        return self._rows(
            APPOINTMENTS,
            patient_id=rng.integer("visiting patient", 1, self.size(PATIENTS)),
            doctor_id=rng.integer("visited doctor", 1, self.size(DOCTORS)),
            appointment_date=rng.day("appointment", *self.period(ACTIVITY_YEARS)),
            status=rng.choice("status", STATUSES),
            visit_type=rng.choice("visit type", VISIT_TYPES),
        )

    def admissions(self) -> DataFrame:
        """Generate admissions for random patients. Discharge dates may fall after the as-of date."""
        rng = self._draws(ADMISSIONS)
        admission_date = rng.day("admission", *self.period(ACTIVITY_YEARS))
        return self._rows(
            ADMISSIONS,
            patient_id=rng.integer("admitted patient", 1, self.size(PATIENTS)),
            department=rng.choice("admitting department", DEPARTMENTS),
            admission_date=admission_date,
            discharge_date=date_add(
                admission_date, rng.integer("stay", *STAY_DAYS_RANGE).cast("int")
            ),
        )

    def billing(self) -> DataFrame:
        """Generate bills that balance to the cent. Patient and admission ids are sampled independently."""
        rng = self._draws(BILLING)
        charged = rng.integer("charges", 100 * CHARGE_RANGE[0], 100 * CHARGE_RANGE[1])
        insured = rng.integer("cover", 0, floor(charged * MAX_COVER_PERCENT / 100))
        amounts_in_cents = {
            "service_charges": charged,
            "insurance_amount": insured,
            "total_bill": charged - insured,
        }
        is_inpatient = ~rng.chance("outpatient", OUTPATIENT_SHARE)
        return self._rows(
            BILLING,
            patient_id=rng.integer("billed patient", 1, self.size(PATIENTS)),
            admission_id=when(
                is_inpatient, rng.integer("billed stay", 1, self.size(ADMISSIONS))
            ),
            **{
                name: amount.cast("decimal(12,0)") / 100
                for name, amount in amounts_in_cents.items()
            },
        )

    def delivery(self) -> dict[Table, DataFrame]:
        """Generate all five tables with exact counts of null ages, duplicate patients and orphan appointments."""
        patients = inject_nulls(
            self.patients(), "age", self._picks(PATIENTS, NULL_AGES_PER_UNIT, "blank")
        )
        is_orphan = self._picks(APPOINTMENTS, ORPHAN_APPOINTMENTS_PER_UNIT, "orphan")
        return {
            PATIENTS: inject_duplicates(
                patients, self._picks(PATIENTS, DUPLICATE_PATIENTS_PER_UNIT, "copy")
            ),
            DOCTORS: self.doctors(),
            APPOINTMENTS: inject_orphans(
                self.appointments(), PATIENTS.key, is_orphan, self.size(PATIENTS) + 1
            ),
            ADMISSIONS: self.admissions(),
            BILLING: self.billing(),
        }

    def range_checks(self) -> dict[Table, Column]:
        """Return a non-nullable predicate per table that checks values against the generator's ranges."""
        activity_period = self.period(ACTIVITY_YEARS)
        charges = col("service_charges")
        insured = col("insurance_amount")
        rules = {
            PATIENTS: (isnull("age") | col("age").between(*AGE_RANGE))
            & col("gender").isin(*GENDERS)
            & col("registration_date").between(*self.period(REGISTRATION_YEARS))
            & col("insurance_type").isin(*INSURANCE_TYPES),
            DOCTORS: col("department").isin(*DEPARTMENTS)
            & col("experience_years").between(*EXPERIENCE_YEARS_RANGE),
            APPOINTMENTS: col("appointment_date").between(*activity_period)
            & col("status").isin(*STATUSES)
            & col("visit_type").isin(*VISIT_TYPES),
            ADMISSIONS: col("department").isin(*DEPARTMENTS)
            & col("admission_date").between(*activity_period)
            & datediff("discharge_date", "admission_date").between(*STAY_DAYS_RANGE),
            BILLING: charges.between(*CHARGE_RANGE)
            & (insured * 100).between(0, charges * MAX_COVER_PERCENT)
            & (col("total_bill") == charges - insured),
        }
        return {table: coalesce(rule, lit(False)) for table, rule in rules.items()}

    def _draws(self, table: Table) -> SeededRandom:
        return SeededRandom(self.seed, [table.key])

    def _picks(self, table: Table, rows_per_unit: int, label: str) -> Column:
        return in_exact_sample(
            table.key, rows_per_unit * self.units, self.size(table), self.seed, label
        )

    def _rows(self, table: Table, **values: Column) -> DataFrame:
        num_rows = self.size(table)
        num_partitions = max(
            min(self.units, self.spark.sparkContext.defaultParallelism),
            num_rows // ROWS_PER_TASK,
            1,
        )
        ids = self.spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(
            table.key
        )
        return conform(ids.withColumns(values), table.schema)


def _generate_word(rng: SeededRandom, label: str, num_syllables: int) -> Column:
    first_syllable = rng.choice(
        label, [syllable.capitalize() for syllable in SYLLABLES]
    )
    return concat(
        first_syllable,
        *(
            rng.choice(f"{label} {position}", SYLLABLES)
            for position in range(1, num_syllables)
        ),
    )


def _generate_person_name(rng: SeededRandom, label: str) -> Column:
    return concat_ws(
        " ",
        _generate_word(rng, f"{label} given name", 3),
        _generate_word(rng, f"{label} family name", 4),
    )
