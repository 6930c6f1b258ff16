SELECT report_id, current_hosp - current_icu AS on_ward,
    current_icu - current_vent AS icu_unventilated, current_vent AS ventilated
FROM region_reports
