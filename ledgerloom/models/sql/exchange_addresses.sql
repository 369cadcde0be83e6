SELECT address, label FROM dim_labels WHERE label_type = 'cex'
