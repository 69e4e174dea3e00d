-- The seven competency domains and their abbreviations.
SELECT * FROM (VALUES
    ('Knowledge for Practice', 'KP'),
    ('Patient Care', 'PC'),
    ('Interprofessional Collaboration', 'IPC'),
    ('Professionalism', NULL),
    ('Interpersonal and Communication Skills', NULL),
    ('Systems-Based Practice', NULL),
    ('Practice-Based Learning and Improvement', NULL)
) domains (label, abbreviation)
