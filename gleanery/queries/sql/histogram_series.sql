-- uses: top_classes, short_label
SELECT repository_id, class_rank, s.short_label, n_projects
FROM top_classes JOIN short_label s USING (primary_class)
