"""SQL expressions that classify CRM deals by stage."""

from closebook.catalog import BOOKED_STAGES, LOST_STAGES, PENDING_STAGES, WON_STAGES
from closebook.functions.text import is_label

IS_WON = is_label("stage", WON_STAGES)
IS_PENDING = is_label("stage", PENDING_STAGES)
IS_BOOKED = is_label("stage", BOOKED_STAGES)
IS_LOST = is_label("stage", LOST_STAGES)

STATUS = f"""CASE
    WHEN is_deleted THEN 'deleted'
    WHEN {IS_WON} THEN 'won'
    WHEN {IS_PENDING} THEN 'pending'
    WHEN {IS_LOST} THEN 'lost'
    ELSE 'open'
END"""
