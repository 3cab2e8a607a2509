SELECT case_id,
       CASE WHEN regexp_matches(lower(question), 'plot|graph|visualize|histogram|chart') THEN 'visual' ELSE 'textual' END AS route
FROM assistant_answers
