-- Student profile fields as family 'o' cells, skipping null and empty values.
SELECT profile_seq, encode(id) AS row_key, 'o' AS family, qualifier, encode(v) AS value FROM (
    SELECT profile_seq, id, 'name' AS qualifier, name AS v FROM student_profiles
    UNION ALL SELECT profile_seq, id, 'age', age FROM student_profiles
    UNION ALL SELECT profile_seq, id, 'city', city FROM student_profiles
) WHERE v IS NOT NULL AND v <> ''
