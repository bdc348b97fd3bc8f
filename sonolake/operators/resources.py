"""Convert patients, exams and devices to linked JSON resources.

Resource types follow FHIR naming. The documents are simplified and would not pass a
FHIR validator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, to_json

from sonolake.functions.literals import EXACT_JSON_OPTIONS
from sonolake.functions.records import record


def _build_reference(resource_type: str, id_column: str) -> Column:
    return concat(lit(f"{resource_type}/"), col(id_column).cast("string"))


def _build_resource(
    resource_type: str,
    id_column: str,
    references: Mapping[str, Column],
    **fields: Column,
) -> Column:
    resource_id = col(id_column).cast("string")
    document = record(
        resourceType=resource_type, id=resource_id, **references, **fields
    )
    return record(
        resource_type=resource_type,
        resource_id=resource_id,
        refers_to=array(*references.values()).cast("array<string>"),
        document=to_json(document, EXACT_JSON_OPTIONS | {"ignoreNullFields": "false"}),
    )


def to_fhir_resources(
    patients: DataFrame, exams: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build a Patient per patient, an ImagingStudy and an Observation per exam, and a Device per registered device."""
    patient = _build_resource(
        "Patient",
        "patient_id",
        {},
        gender=col("sex"),
        riskCategory=col("risk_category"),
        birthDate=lit(None).cast("date"),
    )
    study = _build_resource(
        "ImagingStudy",
        "exam_id",
        {
            "subject": _build_reference("Patient", "patient_id"),
            "device": _build_reference("Device", "device_id"),
        },
        examType=col("exam_type"),
        started=col("exam_timestamp"),
    )
    observation = _build_resource(
        "Observation",
        "exam_id",
        {"derivedFrom": _build_reference("ImagingStudy", "exam_id")},
        imageQualityScore=col("image_quality_score"),
        outcome=col("outcome_label"),
    )
    device = _build_resource(
        "Device",
        "device_id",
        {},
        deviceName=col("device_name"),
        location=col("device_location"),
        installedDate=col("installed_date"),
    )
    return (
        patients.select(inline(array(patient)))
        .union(exams.select(inline(array(study, observation))))
        .union(devices.select(inline(array(device))))
    )
