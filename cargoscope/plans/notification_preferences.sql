SELECT issued_by AS user_id, notification_type AS type, coalesce(in_app, true) AS in_app, coalesce(email, true) AS email,
       coalesce(sms, false) AS sms, "at" AS updated_at
FROM service_command
WHERE kind = 'set_channels' AND issued_by <> '' AND notification_type <> ''
QUALIFY row_number() OVER (PARTITION BY issued_by, notification_type ORDER BY "at" DESC, id DESC) = 1
