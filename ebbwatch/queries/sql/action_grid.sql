SELECT * FROM (
    VALUES ('High', 'High', 'Urgent Save'), ('High', 'Medium', 'Protect'), ('High', 'Low', 'Monitor'),
           ('Mid', 'High', 'Retain'), ('Mid', 'Medium', 'Engage'), ('Mid', 'Low', 'Maintain'),
           ('Low', 'High', 'Evaluate'), ('Low', 'Medium', 'Watch'), ('Low', 'Low', 'Automate')
) grid(band, tier, action)
