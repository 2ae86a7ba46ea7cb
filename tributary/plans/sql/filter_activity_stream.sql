SELECT "User", gt AS activity, Model AS model, Arrival_Time
FROM activity_readings WHERE "User" = 'a' AND gt IN ('walk', 'stand');
