"""Declared schemas of the hotel data set.

Three areas share one folder: room stays (room_type, room_rate, room, guest, booking, charge,
payment), the service catalogue kept in two fragments with its purchases, change
log, category hierarchy and class graph (service, service_booking,
service_change, hier, triple), and prescriptions (patient_med, whose patients are
guests). Money is decimal, never float; wall-clock times carry no time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
DOSE = T.DecimalType(6, 2)
TOTAL = T.DecimalType(20, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns, key, column defaults and text length limits."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    max_length: dict = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("room_type",
                  _schema(("room_type_id", LONG), ("type_name", STR),
                          ("price_per_night", MONEY), ("capacity", INT)),
                  key=("room_type_id",), max_length={"type_name": 50},
                  required=("type_name", "price_per_night", "capacity")),
        TableSpec("room_rate",
                  _schema(("rate_id", LONG), ("room_type_id", LONG), ("valid_from", DATE),
                          ("valid_to", DATE), ("nightly_rate", MONEY)),
                  key=("rate_id",), required=("room_type_id", "valid_from", "nightly_rate")),
        TableSpec("room",
                  _schema(("room_id", LONG), ("room_type_id", LONG), ("status", STR),
                          ("floor", INT), ("description", STR)),
                  key=("room_id",), defaults={"status": "Available"},
                  max_length={"status": 20}, required=("room_type_id",)),
        TableSpec("guest",
                  _schema(("guest_id", LONG), ("full_name", STR), ("phone", STR),
                          ("email", STR), ("national_id", STR)),
                  key=("guest_id",),
                  max_length={"full_name": 100, "phone": 20, "email": 100, "national_id": 20},
                  required=("full_name",)),
        TableSpec("booking",
                  _schema(("booking_id", LONG), ("guest_id", LONG), ("room_id", LONG),
                          ("check_in", DATE), ("check_out", DATE), ("status", STR)),
                  key=("booking_id",), defaults={"status": "Booked"},
                  max_length={"status": 20},
                  required=("guest_id", "room_id", "check_in", "check_out")),
        TableSpec("stay_request",
                  _schema(("request_id", LONG), ("guest_id", LONG), ("room_id", LONG),
                          ("check_in", DATE), ("check_out", DATE), ("requested_at", TS)),
                  key=("request_id",)),
        TableSpec("charge",
                  _schema(("charge_id", LONG), ("booking_id", LONG), ("description", STR),
                          ("cost", MONEY), ("staff_id", INT)),
                  key=("charge_id",), max_length={"description": 100},
                  required=("booking_id", "description", "cost")),
        TableSpec("payment",
                  _schema(("payment_id", LONG), ("booking_id", LONG), ("amount", MONEY),
                          ("payment_date", DATE), ("method", STR)),
                  key=("payment_id",), max_length={"method": 50},
                  required=("booking_id", "amount", "payment_date")),
        TableSpec("service",
                  _schema(("service_id", LONG), ("service_name", STR), ("service_type", STR),
                          ("price", MONEY), ("status", STR), ("fragment", STR)),
                  key=("fragment", "service_id"),
                  max_length={"service_name": 100, "service_type": 50, "status": 20}),
        TableSpec("service_booking",
                  _schema(("service_booking_id", LONG), ("guest_id", LONG),
                          ("service_id", LONG), ("booking_date", TS), ("amount", MONEY)),
                  key=("service_booking_id",)),
        TableSpec("service_change",
                  _schema(("seq", LONG), ("txn_id", LONG), ("op", STR), ("changed_at", TS),
                          ("service_id", LONG), ("service_name", STR), ("service_type", STR),
                          ("price", MONEY), ("status", STR)),
                  key=("seq", "service_id")),
        TableSpec("hier",
                  _schema(("parent_id", LONG), ("child_id", LONG), ("relation_type", STR)),
                  max_length={"relation_type": 20}),
        TableSpec("triple", _schema(("s", STR), ("p", STR), ("o", STR)),
                  max_length={"s": 64, "p": 64, "o": 64}),
        TableSpec("patient_med",
                  _schema(("patient_med_id", LONG), ("patient_id", LONG), ("med_name", STR),
                          ("dose_mg", DOSE), ("start_dt", DATE), ("end_dt", DATE)),
                  key=("patient_med_id",), max_length={"med_name": 80},
                  required=("patient_id", "med_name", "start_dt")),
    ]
}

# The service catalogue without its storage label: the shape of each fragment.
CATALOGUE_COLUMNS = ["service_id", "service_name", "service_type", "price", "status"]

# Shape of the price-total audit trail.
AUDIT_SCHEMA = _schema(("seq", LONG), ("bef_total", TOTAL), ("aft_total", TOTAL),
                       ("changed_at", TS), ("key_col", STR))
