from newsmill.cli import main

raise SystemExit(main())
