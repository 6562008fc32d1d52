-- uses: donor_action_plan
SELECT *,
       (SELECT count(*) FROM donor_action_plan WHERE list_contains(recommended_interventions, intervention)) AS donors,
       (SELECT count(*) FROM donor_action_plan WHERE recommended_interventions[1] = intervention) AS first_choice_donors
FROM (VALUES
    (1, 'SMS reminder with altruistic appeal', 'High churn risk', 'High', 1),
    (2, 'Post-donation counseling and thank-you follow-up', 'First-time donors', 'High', 1),
    (3, 'Personalized phone outreach', 'High churn risk', 'High', 2),
    (4, 'Personalized donation invitation', 'At-risk donors', 'Medium', 3),
    (5, 'Notify about nearby donation camps', 'Camp-oriented donors', 'Medium-High', 3),
    (6, 'Deferral-aware SMS with flexible scheduling', 'Female donors', 'Medium', 3),
    (7, 'Recognition certificate and loyalty appreciation', 'Frequent donors', 'Medium', 4)
) catalogue(rule_no, intervention, audience, expected_impact, priority)
