-- The twenty controls that failed most often.
-- uses: control_effectiveness
SELECT row_number() OVER (ORDER BY failed_tests DESC, partial_tests DESC, control_id) AS position, *
FROM control_effectiveness
QUALIFY position <= 20
