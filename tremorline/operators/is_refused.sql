id IS NULL
OR length(id) > 255
OR greatest(length(updated), length(event_type), 0) > 50
OR greatest(length(alert), length(status), 0) > 20
OR greatest(length(mag_type), length(net), length(tz), 0) > 10
