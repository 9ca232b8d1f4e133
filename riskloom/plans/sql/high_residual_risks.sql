-- Open risks rated High or Critical, with advice.
-- uses: risk_base
SELECT
    risk_id, application_id, application_name, business_unit, criticality, data_sensitivity,
    risk_category, risk_title, risk_owner, inherent_score, inherent_rating, residual_score,
    residual_rating, risk_status, treatment_status, target_treatment_date,
    if(residual_rating = 'Critical', 'Immediate executive attention', 'Prioritise remediation')
        AS recommended_management_action
FROM risk_base
WHERE residual_rating IN ('High', 'Critical') AND risk_status != 'Closed'
