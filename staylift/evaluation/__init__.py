"""Model evaluation: rankings, lift, campaign sizing and classification metrics.

A *scored* table has one row per ``member_id`` with ``p_stay_control``, ``p_stay_treated`` and their
difference ``uplift_score``. Outcome reports also require ``outreach`` and ``churn``.
"""
