-- $1 stripped and lower-cased.
{{lower: {{strip: $1}}}}
