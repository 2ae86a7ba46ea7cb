SELECT DISTINCT * FROM activity_readings;
