SELECT employee_id, promotion_gap_flag AS long_promotion_gap,
       manager_change_flag AS manager_changed,
       low_pay, low_satisfaction, low_rating, declining_rating, volatile_rating,
       attrition_risk_score, attrition_risk_score >= 50 AS high_risk
FROM {{_profile_features}}
